"""Small retail dataset for end-to-end job tests. All vendors, IDs and figures are synthetic."""

from shelfpulse.sources.tables import read_table
from shelfpulse.sources.vocabulary import DEFAULT_METRIC_ALIASES
from tests.support import write_table

FIRST, SECOND = "B000000001", "B000000002"
EXPORT_PATH = "weekly/performance/V0001-W49-W50-2025.csv"
EXPORT_CSV = (
    "ASIN,Brand Name,Product GMS($)(Week 49 ),Product GMS($)(Week 50 ),Net PPM(Week 49 )(%),"
    "Net PPM(Week 50 )(%),Net Ordered Units(Week 49 ),Net Ordered Units(Week 50 ),Notes\n"
    f"{FIRST},Alder & <Sons>,200.00,150.00,20.00%,10.00%,10,10\n"
    f"{SECOND},Birch,0,80.00,(5.00)%,(5.00)%,-1,N/A\n"
    ",,200.00,230.00,20.00%,4.78%,9,10\n"
)
DELIVERIES = {
    EXPORT_PATH: EXPORT_CSV,
    "weekly/performance/V0002-W50-no-id.csv": "Item,GV(Week 50 )\nx,1\n",
    "weekly/performance/V0003-W50-cut.csv": 'ASIN,GV(Week 50 )\n"x',
}


def make_revenue_export(week, **revenues):
    lines = "".join(f"{asin},{revenue}\n" for asin, revenue in revenues.items())
    return f"ASIN,Product GMS($)(Week {week} )\n{lines}".encode()
