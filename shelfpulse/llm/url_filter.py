"""Allow or block URLs using manual rules, falling back to learned path templates.

The templates let a crawler skip known low-quality sections of a site without fetching them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from shelfpulse.frames import quoted_columns, with_columns, project
from shelfpulse.functions.sql import (
    case_when,
    comma_join,
    double,
    extract,
    record,
    substitute,
    text,
)
from shelfpulse.llm.path_templates import TemplateTree, TreeOptions, fit_template_tree
from shelfpulse.llm.quality_classifier import QualityModel, score_quality
from shelfpulse.workspace import stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")
# Boilerplate elements, line-breaking tags and HTML entities handled during text extraction.
_BOILERPLATE_PATTERN = (
    r"(?is)<(head|script|style|nav|aside|footer)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)"
)
_LINE_BREAK_PATTERN = r"(?i)</?(?:p|br|div|li|tr|h[1-6])\b[^<>]*+>"
_HTML_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&nbsp;": " ", "&amp;": "&"}


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(f"{self} needs a lower-case host, and must allow or block")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def fits(self) -> str:
        """SQL predicate that tests whether the rule matches a row's ``host`` and ``path``."""
        host_matches = (
            f"host = {text(self.host)} OR endswith(host, {text('.' + self.host)})"
        )
        return f"({host_matches}) AND startswith(path, {text(self.path)})"


def parse_url_parts(url: str) -> dict[str, str]:
    """Return SQL for ``host`` and ``path``; both are empty if the URL is null or lacks ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased.
    The path runs from there to the next ``?`` or ``#``.
    """
    host, path = (
        extract(f"coalesce({url}, '')", _URL_PATTERN, group) for group in (1, 2)
    )
    return {
        "host": f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')",
        "path": path,
    }


def label_by_content(pages: DataFrame, model: QualityModel) -> DataFrame:
    """Return each fetched page's ``url`` and ``is_bad``, true if its text scores below 0.5.

    Pages with null ``html`` were not fetched and are dropped. The result is empty unless the model
    was trained on both good and bad examples.
    """
    content = substitute(
        substitute("html", _BOILERPLATE_PATTERN), _LINE_BREAK_PATTERN, "\n"
    )
    content = substitute(content, "<[^<>]*+>")
    for entity, character in _HTML_ENTITIES.items():
        content = f"replace({content}, {text(entity)}, {text(character)})"
    texts = project(
        pages.filter(f"html IS NOT NULL AND {model.can_judge}"), "url", text=content
    )
    return project(score_quality(texts, model), "url", is_bad="quality_score < 0.5D")


def learn_templates(
    examples: DataFrame, options: TreeOptions = TreeOptions()
) -> TemplateTree:
    """Fit a template tree on ``url`` and ``is_bad`` examples, ignoring URLs without a host."""
    parsed_df = project(examples, "is_bad", **parse_url_parts("url"))
    return fit_template_tree(parsed_df.filter("host != ''"), options)


def classify_urls(
    pages: DataFrame,
    tree: TemplateTree,
    rules: Sequence[UrlRule] = (),
    min_purity: float = 0.6,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    The longest matching rule takes precedence; ties go to block rules, then to the longer host.
    If no rule matches, a URL is blocked when its template's purity is at least ``min_purity``.

    URLs that are null or empty, lack ``://``, or whose host has no labels have no template and are
    allowed. URLs are never truncated. Rows are classified independently, including duplicates.
    Other columns pass through, nulls included, unless they share a name with an output column.
    Empty input produces empty output.
    """
    passthrough_columns = quoted_columns(pages, without=_OUTPUT_COLUMNS)
    parsed_df = project(
        pages,
        passed=f"struct({comma_join(passthrough_columns)})",
        **parse_url_parts("url"),
    )
    matched_df = tree.match(
        stage(with_columns(parsed_df, segments=tree.options.segments("path")))
    )
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, -len(r.host))
    )
    decision_expr = case_when(
        *(
            (r.fits, record(name=text(r.name), verdict=text(r.verdict)))
            for r in sorted_rules
        ),
        otherwise=record(
            name="string(NULL)",
            verdict=f"if(purity >= {double(min_purity)}, {text(BLOCK)}, {text(ALLOW)})",
        ),
    )
    return project(
        with_columns(matched_df, deciding=decision_expr),
        "passed.*",
        "host",
        "path",
        rule="deciding.name",
        verdict="deciding.verdict",
        template="template",
        purity="purity",
    )
