"""Named views over the saved warehouse tables.

The views are SQL text over the table folders of one build, and each build publishes
them anew.  Their definitions match the DataFrame reports in ``staymart.operators.reports``:
the rates are rounded half away from zero on exact integers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.functions.measures import LEAD_TIME_EDGES, LEAD_TIME_LAST
from staymart.schemas import FACT_COLUMNS, RESORT_HOTEL

VIEW_NAMES = (
    "v_fact_booking_resort",
    "v_booking_active_resort",
    "v_kpi_adr_month_resort",
    "v_kpi_cancel_by_channel_resort",
    "v_kpi_leadtime_buckets_resort",
)


def _src(path: str) -> str:
    escaped = path.replace("`", "``")
    return f"parquet.`{escaped}`"


def view_sql(tables: Mapping[str, str], views: Mapping[str, str] | None = None, resort: str = RESORT_HOTEL) -> dict[str, str]:
    """SELECT text of each view.

    ``tables`` maps fact_booking, dim_hotel, dim_date and dim_market to what stands for them
    after FROM, and ``views`` does so for the views that others build on (their plain names
    unless given).
    """
    views = views or {name: name for name in VIEW_NAMES}
    fact_cols = ", ".join(f"f.{c}" for c in FACT_COLUMNS if c != "est_room_revenue")
    fact_cols += ", f.est_room_revenue, f.load_ts"
    code = resort.replace("'", "''")
    buckets = " ".join(f"WHEN lead_time < {bound} THEN '{label}'" for bound, label in LEAD_TIME_EDGES)
    return {
        "v_fact_booking_resort": f"""
            SELECT {fact_cols}
            FROM {tables['fact_booking']} f
            LEFT SEMI JOIN (SELECT hotel_key FROM {tables['dim_hotel']} WHERE hotel_code = '{code}') h
              ON f.hotel_key = h.hotel_key""",
        "v_booking_active_resort": f"""
            SELECT * FROM {views['v_fact_booking_resort']} WHERE is_canceled = 0""",
        "v_kpi_adr_month_resort": f"""
            SELECT ym,
                   CASE WHEN den <> 0 THEN
                   CAST(CAST(CAST(sign(num) AS BIGINT)
                             * ((2 * abs(CAST(num * 10000 AS DECIMAL(38,0))) + 100 * den) div (200 * den))
                             AS DECIMAL(20,0)) / 100 AS DECIMAL(12,2)) END AS adr
            FROM (SELECT date_format(d.full_date, 'yyyy-MM') AS ym,
                         sum(f.adr * f.total_nights) AS num,
                         sum(f.total_nights) AS den
                  FROM {views['v_booking_active_resort']} f
                  JOIN {tables['dim_date']} d ON d.date_key = f.arrival_date_key
                  GROUP BY date_format(d.full_date, 'yyyy-MM')) a""",
        "v_kpi_cancel_by_channel_resort": f"""
            SELECT distribution_channel,
                   CAST(CAST((2 * 10000 * canceled + bookings) div (2 * bookings) AS DECIMAL(20,0)) / 100
                        AS DECIMAL(7,2)) AS cancel_pct,
                   bookings
            FROM (SELECT m.distribution_channel,
                         sum(CAST(f.is_canceled AS BIGINT)) AS canceled,
                         count(*) AS bookings
                  FROM {views['v_fact_booking_resort']} f
                  JOIN {tables['dim_market']} m ON m.market_key = f.market_key
                  GROUP BY m.distribution_channel) a""",
        "v_kpi_leadtime_buckets_resort": f"""
            SELECT bucket, count(*) AS bookings
            FROM (SELECT CASE {buckets} ELSE '{LEAD_TIME_LAST}' END AS bucket
                  FROM {views['v_booking_active_resort']}) b
            GROUP BY bucket""",
    }


def register_views(spark: SparkSession, tables: Mapping[str, str], resort: str = RESORT_HOTEL) -> list[str]:
    """Create or replace the five views over table folders; returns their names."""
    for name, body in view_sql({t: _src(path) for t, path in tables.items()}, resort=resort).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {body}")
    return list(VIEW_NAMES)


def view_row_counts(spark: SparkSession, names=VIEW_NAMES) -> DataFrame:
    """(view_name, rows): how many rows each view yields now."""
    out = None
    for name in names:
        one = spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("view_name"), "rows")
        out = one if out is None else out.unionByName(one)
    return out
