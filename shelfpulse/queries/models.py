"""Price elasticity and revenue forecast models trained on the weekly metrics table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.operators import models
from shelfpulse.queries import inputs

log = logging.getLogger(__name__)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from its weekly units and price."""
    return models.fit_price_elasticity(inputs.read_product_weeks(spark, data_dir))


PRICE_ELASTICITY_SQL = """
SELECT asin, count(*) AS observations, regr_intercept(y, x) AS intercept,
    regr_slope(y, x) AS elasticity, CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT asin, ln(average_selling_price) AS x, ln(ordered_units) AS y FROM weekly_metrics
    WHERE asin IS NOT NULL AND ordered_units > 0 AND average_selling_price > 0)
GROUP BY asin HAVING count(*) >= 8 AND count(DISTINCT x) >= 2"""


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict revenue per product for the last four weeks with a model trained on earlier weeks."""
    forecast = models.forecast_revenue(inputs.read_product_weeks(spark, data_dir))
    log.info(
        "%s has a held-out log error of %s; repeating the week before has %s",
        forecast.model,
        forecast.error,
        forecast.naive_error,
    )
    return forecast.predictions
