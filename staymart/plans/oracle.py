"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each query reads the input tables registered as views under their own names
(booking_feed, feed_lines, wh_fact_booking, wh_dim_*).  The SQL is written
independently of the Spark jobs - integer rounding by digits instead of
decimal casts, ``try_strptime`` instead of arithmetic date checks - so the
tests compare two derivations of every figure.  Jobs whose ids are open by
design (booking_key, row_id), approximate sizes, files and streams have no
entry here; their tests compare against brute force or round trips instead.
"""

from __future__ import annotations

from staymart.functions.measures import LEAD_TIME_EDGES, LEAD_TIME_LAST
from staymart.schemas import ADR_MAX, CLEANED_COLUMNS, STAGING_FIELDS, Field

NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?'"


def _raw(name: str) -> str:
    return f"(CASE WHEN {name} = '\\N' THEN NULL ELSE {name} END)"


def _int_sql(field: Field, src: str | None = None) -> str:
    x = _raw(src or field.name)
    num = f"regexp_extract(trim({x}), {NUM}, 0)"
    digits = f"ltrim(regexp_extract({num}, '[0-9]+', 0), '0')"
    up = f"(CASE WHEN regexp_extract({num}, '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END)"
    magnitude = f"(CASE WHEN length({digits}) > 18 THEN {field.max_value + 1} ELSE CAST(coalesce(nullif({digits}, ''), '0') AS HUGEINT) + {up} END)"
    signed = f"(CASE WHEN {num} LIKE '-%' THEN -{magnitude} ELSE {magnitude} END)"
    clamped = f"least(greatest({signed}, 0), {field.max_value})"
    sql_type = {"ShortType()": "SMALLINT", "IntegerType()": "INTEGER", "LongType()": "BIGINT"}[repr(field.dtype)]
    body = f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {num} = '' THEN 0 ELSE {clamped} END AS {sql_type})"
    if field.kind == "flag":
        return f"coalesce({body}, 0::SMALLINT)"
    return body


def _adr_sql(field: Field) -> str:
    x = _raw(field.name)
    num = f"regexp_extract(trim({x}), {NUM}, 0)"
    whole = f"ltrim(regexp_extract({num}, '[0-9]+', 0), '0')"
    frac = f"regexp_extract({num}, '\\.([0-9]+)', 1)"
    four = f"rpad(substr({frac}, 1, 4), 4, '0')"
    up = f"(CASE WHEN substr({frac}, 5, 1) >= '5' THEN 0.0001 ELSE 0 END)"
    magnitude = f"(CASE WHEN length({whole}) > 20 THEN 10000000 ELSE CAST(coalesce(nullif({whole}, ''), '0') || '.' || {four} AS DECIMAL(38,4)) + {up} END)"
    signed = f"(CASE WHEN {num} LIKE '-%' THEN -{magnitude} ELSE {magnitude} END)"
    clamped = f"least(greatest({signed}, -{ADR_MAX}), {ADR_MAX})"
    return f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN {num} = '' THEN 0 ELSE {clamped} END AS DECIMAL(10,4))"


def _children_text_sql(src: str = "children") -> str:
    x = _raw(src)
    return f"(CASE WHEN lower(trim({x})) IN ('', 'na', 'n/a', 'nan', 'null') THEN NULL ELSE {x} END)"


def _children_sql(src: str = "children") -> str:
    ct = _children_text_sql(src)
    t = f"trim({ct})"
    digits = f"regexp_extract({t}, '^[0-9]+', 0)"
    return (
        f"CAST(CASE WHEN {ct} IS NULL THEN NULL "
        f"WHEN {digits} <> '' THEN (CASE WHEN length(ltrim({digits}, '0')) > 3 THEN 255 ELSE least(CAST({digits} AS INTEGER), 255) END) "
        f"WHEN regexp_matches({t}, '^-[0-9]') THEN 255 ELSE 0 END AS SMALLINT)"
    )


def _field_sql(field: Field) -> str:
    if field.kind == "text":
        return f"substr({_raw(field.name)}, 1, {field.length})"
    if field.kind == "children":
        return _children_sql(field.name)
    if field.kind == "decimal":
        return _adr_sql(field)
    return _int_sql(field)


STAGING_SQL = "SELECT " + ",\n  ".join(f"{_field_sql(f)} AS {f.name}" for f in STAGING_FIELDS) + "\nFROM booking_feed"

_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"
MONTH_NUM_SQL = f"CAST(list_position({_MONTHS}, lower(trim(arrival_date_month))) AS SMALLINT)"
ARRIVAL_SQL = (
    f"(CASE WHEN arrival_date_year BETWEEN 1 AND 9999 THEN CAST(try_strptime(printf('%04d-%02d-%02d', "
    f"arrival_date_year, {MONTH_NUM_SQL}, arrival_date_day_of_month), '%Y-%m-%d') AS DATE) END)"
)
STATUS_DATE_SQL = (
    "(CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
    "THEN CAST(try_strptime(reservation_status_date, '%Y-%m-%d') AS DATE) END)"
)
TOTAL_NIGHTS_SQL = "CAST(coalesce(stays_in_weekend_nights, 0) + coalesce(stays_in_week_nights, 0) AS INTEGER)"

_cleaned_exprs = {
    "arrival_date": ARRIVAL_SQL,
    "arrival_date_month": MONTH_NUM_SQL,
    "total_nights": TOTAL_NIGHTS_SQL,
    "reservation_status_date": STATUS_DATE_SQL,
}


def cleaned_sql(source: str) -> str:
    """The cleaned layer over a staging relation named ``source``."""
    return "SELECT " + ",\n  ".join(f"{_cleaned_exprs.get(c, c)} AS {c}" for c in CLEANED_COLUMNS) + f"\nFROM {source}"


def _with(body: str) -> str:
    return f"WITH staging AS ({STAGING_SQL}),\ncleaned AS ({cleaned_sql('staging')})\n{body}"


_ATTRS = "meal, reserved_room_type, assigned_room_type, deposit_type, agent, company"

# The star schema built from the cleaned layer: dimensions numbered by natural key and
# the fact joined with the warehouse's match rules.
_STAR = f"""
dim_hotel AS (SELECT row_number() OVER (ORDER BY hotel) AS hotel_key, hotel AS hotel_code
              FROM (SELECT DISTINCT hotel FROM cleaned WHERE hotel IS NOT NULL) h),
bounds AS (SELECT coalesce(min(arrival_date), DATE '2015-01-01') AS lo, coalesce(max(arrival_date), DATE '2017-12-31') AS hi FROM cleaned),
spine AS (SELECT CAST(t.d AS DATE) AS full_date FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) t(d)),
dim_date AS (SELECT row_number() OVER (ORDER BY full_date) AS date_key, full_date FROM spine
             UNION ALL
             SELECT (SELECT count(*) FROM spine) + 1, DATE '1900-01-01'
             WHERE NOT EXISTS (SELECT 1 FROM spine WHERE full_date = DATE '1900-01-01')),
dim_market AS (SELECT row_number() OVER (ORDER BY market_segment NULLS FIRST, distribution_channel NULLS FIRST) AS market_key,
                      market_segment, distribution_channel
               FROM (SELECT DISTINCT market_segment, distribution_channel FROM cleaned) m),
dim_customer AS (SELECT row_number() OVER (ORDER BY country NULLS FIRST, customer_type NULLS FIRST, is_repeated_guest NULLS FIRST) AS customer_key,
                        country, customer_type, is_repeated_guest
                 FROM (SELECT DISTINCT country, customer_type, coalesce(is_repeated_guest, 0) AS is_repeated_guest FROM cleaned) c),
dim_booking_attr AS (SELECT row_number() OVER (ORDER BY meal NULLS FIRST, reserved_room_type NULLS FIRST, assigned_room_type NULLS FIRST,
                                                        deposit_type NULLS FIRST, agent NULLS FIRST, company NULLS FIRST) AS booking_attr_key,
                            {_ATTRS}
                     FROM (SELECT DISTINCT {_ATTRS} FROM cleaned) b),
numbered AS (SELECT row_number() OVER () AS rid, * FROM cleaned),
fact AS (
  SELECT d.rid, h.hotel_key,
         coalesce(dd.date_key, (SELECT date_key FROM dim_date WHERE full_date = DATE '1900-01-01')) AS arrival_date_key,
         m.market_key, c.customer_key, b.booking_attr_key, d.is_canceled, d.lead_time, d.total_nights, d.adr
  FROM numbered d
  JOIN dim_hotel h ON h.hotel_code = d.hotel
  LEFT JOIN dim_date dd ON dd.full_date = d.arrival_date
  JOIN dim_market m ON m.market_segment = d.market_segment AND m.distribution_channel = d.distribution_channel
  JOIN dim_customer c ON c.country = d.country AND coalesce(c.customer_type, '') = coalesce(d.customer_type, '')
                     AND c.is_repeated_guest = coalesce(d.is_repeated_guest, 0)
  JOIN dim_booking_attr b ON b.meal = d.meal AND b.reserved_room_type = d.reserved_room_type
                         AND b.assigned_room_type = d.assigned_room_type AND b.deposit_type = d.deposit_type
                         AND b.agent IS NOT DISTINCT FROM d.agent AND b.company IS NOT DISTINCT FROM d.company)
"""


def _star(body: str) -> str:
    """``body`` over staging, cleaned, the dimensions and the fact (``fact`` keeps the cleaned row number)."""
    return f"WITH staging AS ({STAGING_SQL}),\ncleaned AS ({cleaned_sql('staging')}),{_STAR}\n{body}"


def _cents(num: str, den: str, scale: int) -> str:
    """round(num / den, 2) half away from zero on integers, as DECIMAL(20,2) text."""
    m = f"CAST(({num}) * {10 ** scale} AS HUGEINT)"
    q = f"(CAST({den} AS HUGEINT) * {10 ** scale})"
    units = f"(sign({m}) * ((2 * abs({m}) * 100 + {q}) // (2 * {q})))"
    return f"(CASE WHEN ({den}) <> 0 THEN CAST({units} AS DECIMAL(38,0)) / 100 END)"


_BUCKET_SQL = "CASE " + " ".join(f"WHEN lead_time < {b} THEN '{label}'" for b, label in LEAD_TIME_EDGES) + f" ELSE '{LEAD_TIME_LAST}' END"

_RESORT = "SELECT f.* FROM wh_fact_booking f WHERE f.hotel_key IN (SELECT hotel_key FROM wh_dim_hotel WHERE hotel_code = 'Resort Hotel')"

# Lines of the delivery files split into fields (quoted fields ending at a comma or the end).
_FIELDS = "regexp_extract_all(',' || regexp_replace(line, '\\r$', ''), ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1)"


def _csv_value(i: int) -> str:
    tok = f"f[{i + 1}]"
    return (
        f"CASE WHEN regexp_full_match({tok}, '\"(?:[^\"]|\"\")*\"') THEN replace(substr({tok}, 2, length({tok}) - 2), '\"\"', '\"') "
        f"WHEN {tok} IN ('NULL', '\\N', '') THEN NULL ELSE {tok} END"
    )


def _dim_sql(cols: list[str], key: str, source: str = "cleaned", where: str = "", names: list[str] | None = None) -> str:
    """Distinct natural keys numbered 1..n in ascending order, NULL first."""
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    sel = ", ".join(cols)
    out = ", ".join(f"{c} AS {n}" for c, n in zip(cols, names or cols))
    return f"SELECT row_number() OVER (ORDER BY {order}) AS {key}, {out} FROM (SELECT DISTINCT {sel} FROM {source} {where}) d"


# Declared keys of the saved warehouse: (table, primary key, unique natural key, not-null columns).
_KEY_RULES = (
    ("wh_fact_booking", "booking_key", (),
     ("booking_key", "hotel_key", "arrival_date_key", "market_key", "customer_key", "booking_attr_key", "is_canceled")),
    ("wh_dim_hotel", "hotel_key", ("hotel_code",), ("hotel_key", "hotel_code")),
    ("wh_dim_date", "date_key", ("full_date",),
     ("date_key", "full_date", "year", "month_num", "month_name", "day_of_month", "day_of_week", "week_of_year",
      "quarter_num", "week_mode1", "load_ts")),
    ("wh_dim_market", "market_key", ("market_segment", "distribution_channel"), ("market_key",)),
    ("wh_dim_customer", "customer_key", ("country", "customer_type", "is_repeated_guest"), ("customer_key", "is_repeated_guest")),
    ("wh_dim_booking_attr", "booking_attr_key",
     ("meal", "reserved_room_type", "assigned_room_type", "deposit_type", "agent", "company"), ("booking_attr_key",)),
)


def _key_audit_sql() -> str:
    parts = []
    for table, pk, unique, not_null in _KEY_RULES:
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{pk}' AS column_names, "
            f"coalesce(sum(CASE WHEN {pk} IS NULL OR n > 1 THEN n ELSE 0 END), 0) AS violations "
            f"FROM (SELECT {pk}, count(*) AS n FROM {table} GROUP BY {pk}) g"
        )
        if unique:
            cols = ", ".join(unique)
            no_null = " AND ".join(f"{c} IS NOT NULL" for c in unique)
            parts.append(
                f"SELECT '{table}', 'unique', '{','.join(unique)}', coalesce(sum(CASE WHEN {no_null} AND n > 1 THEN n ELSE 0 END), 0) "
                f"FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY {cols}) g"
            )
        for c in not_null:
            parts.append(f"SELECT '{table}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {table}")
    return " UNION ALL ".join(parts)


_FIELD_COUNT = (
    "length(regexp_replace(regexp_replace(line, '\\r$', ''), '\"([^\"]|\"\")*\"', '', 'g')) "
    "- length(replace(regexp_replace(regexp_replace(line, '\\r$', ''), '\"([^\"]|\"\")*\"', '', 'g'), ',', '')) + 1"
)


# Bookings on the books at k days before arrival, counted anew for every k at which something happens.
BOOKING_PACE_SQL = """
SELECT hotel, ym, k AS days_before,
       count(*) FILTER (last_day = k) AS booked, count(*) FILTER (first_day = k + 1) AS cancelled,
       count(*) FILTER (k BETWEEN first_day AND last_day) AS on_books
FROM booked JOIN (SELECT DISTINCT hotel, ym, unnest([last_day, first_day - 1]) AS k FROM booked) days USING (hotel, ym)
WHERE k >= 0 GROUP BY ALL"""
_BOOKED_SQL = """booked AS (
SELECT * FROM (SELECT hotel, strftime(arrival_date, '%Y-%m') AS ym, CAST(lead_time AS INTEGER) AS last_day,
       CASE WHEN is_canceled = 1 THEN greatest(date_diff('day', reservation_status_date, arrival_date) + 1, 0) ELSE 0 END AS first_day
FROM cleaned WHERE hotel IS NOT NULL AND arrival_date IS NOT NULL AND lead_time IS NOT NULL
  AND NOT (coalesce(is_canceled, 0) = 1 AND reservation_status_date IS NULL)) b
WHERE first_day <= last_day)"""


def _export_sql(day: str) -> str:
    """Cleaned bookings as an export of this day holds them."""
    known = f"coalesce(reservation_status_date <= DATE '{day}', false)"
    return f"""SELECT * REPLACE (CASE WHEN {known} THEN is_canceled ELSE 0 END AS is_canceled,
        CASE WHEN {known} THEN reservation_status END AS reservation_status,
        CASE WHEN {known} THEN reservation_status_date END AS reservation_status_date)
      FROM cleaned WHERE arrival_date - CAST(lead_time AS INTEGER) <= DATE '{day}' AND DATE '{day}' < arrival_date + total_nights"""


# Rows left over on each side are found by EXCEPT ALL, which takes repeated rows one by one.
_LASTING = ", ".join(c for c in CLEANED_COLUMNS if c not in ("is_canceled", "reservation_status", "reservation_status_date"))
DELIVERY_CHANGES_SQL = f"""
SELECT {_LASTING}, n_new - least(n_old, n_new) AS added, n_old - least(n_old, n_new) AS withdrawn, least(n_old, n_new) AS changed
FROM (SELECT {_LASTING}, count(*) FILTER (side = 'old') AS n_old, count(*) FILTER (side = 'new') AS n_new
      FROM (SELECT *, 'old' AS side FROM (SELECT * FROM earlier EXCEPT ALL SELECT * FROM later) o
            UNION ALL SELECT *, 'new' FROM (SELECT * FROM later EXCEPT ALL SELECT * FROM earlier) n) u
      GROUP BY {_LASTING}) g"""


_SUBTOTAL_KEYS = ("hotel_code", "distribution_channel", "country")
KPI_SUBTOTALS_SQL = f"""
SELECT hotel_code, distribution_channel, country,
       concat_ws(',', {", ".join(f"CASE WHEN GROUPING({c}) = 1 THEN '{c}' END" for c in _SUBTOTAL_KEYS)}) AS summed,
       CAST({_cents("sum(is_canceled) * 100", "count(*)", 0)} AS DECIMAL(7,2)) AS cancel_pct, count(*) AS bookings
FROM wh_fact_booking JOIN wh_dim_hotel USING (hotel_key) JOIN wh_dim_market USING (market_key) JOIN wh_dim_customer USING (customer_key)
GROUP BY CUBE (hotel_code, distribution_channel, country)"""


def oracle_queries() -> dict[str, str]:
    from staymart.schemas import RAW_COLUMNS

    csv_cols = ",\n  ".join(f"{_csv_value(i)} AS {c}" for i, c in enumerate(RAW_COLUMNS))
    dim_customer_src = "(SELECT country, customer_type, coalesce(is_repeated_guest, 0) AS is_repeated_guest FROM cleaned)"
    queries = {
        "staging_typed": _with("SELECT * FROM staging"),
        "null_tokens": f"SELECT {_raw('children')} AS children_raw, {_children_text_sql()} AS children_text FROM booking_feed",
        "lenient_unsigned": f"SELECT {_children_text_sql()} AS children_text, {_children_sql()} AS children FROM booking_feed",
        "month_number": _with(f"SELECT arrival_date_month, {MONTH_NUM_SQL} AS month_num FROM staging"),
        "arrival_date": _with(
            f"SELECT arrival_date_year, {MONTH_NUM_SQL} AS month_num, arrival_date_day_of_month, {ARRIVAL_SQL} AS arrival_date FROM staging"
        ),
        "total_nights": _with(f"SELECT stays_in_weekend_nights, stays_in_week_nights, {TOTAL_NIGHTS_SQL} AS total_nights FROM staging"),
        "status_date": _with(f"SELECT reservation_status_date AS status_text, {STATUS_DATE_SQL} AS reservation_status_date FROM staging"),
        "cleaned_bookings": _with("SELECT * FROM cleaned"),
        "booking_pace": _with(f", {_BOOKED_SQL}{BOOKING_PACE_SQL}"),
        "kpi_subtotals": KPI_SUBTOTALS_SQL,
        "delivery_changes": _with(f", earlier AS ({_export_sql('2020-03-01')}), later AS ({_export_sql('2020-04-01')}){DELIVERY_CHANGES_SQL}"),
        "bookings_by_hotel": _with("SELECT hotel, count(*) AS cnt FROM staging GROUP BY hotel"),
        "missing_profile": _with(
            "SELECT sum(CASE WHEN children IS NULL THEN 1 ELSE 0 END) AS null_children, "
            "sum(CASE WHEN agent IS NULL OR agent = 0 THEN 1 ELSE 0 END) AS null_agent, "
            "sum(CASE WHEN company IS NULL OR company = 0 THEN 1 ELSE 0 END) AS null_company FROM staging"
        ),
        "arrival_range": _with(
            "SELECT min(arrival_date) AS min_arrival, max(arrival_date) AS max_arrival, "
            "sum(CASE WHEN arrival_date IS NULL THEN 1 ELSE 0 END) AS null_arrival FROM cleaned"
        ),
        "date_bounds": _with(
            "SELECT coalesce(min(arrival_date), DATE '2015-01-01') AS min_date, coalesce(max(arrival_date), DATE '2017-12-31') AS max_date FROM cleaned"
        ),
        "date_spine": _with(
            "SELECT CAST(d AS DATE) AS full_date FROM (SELECT coalesce(min(arrival_date), DATE '2015-01-01') lo, "
            "coalesce(max(arrival_date), DATE '2017-12-31') hi FROM cleaned) b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) t(d)"
        ),
        "dim_hotel": _with(_dim_sql(["hotel"], "hotel_key", where="WHERE hotel IS NOT NULL", names=["hotel_code"])),
        "dim_market": _with(_dim_sql(["market_segment", "distribution_channel"], "market_key")),
        "dim_customer": _with(_dim_sql(["country", "customer_type", "is_repeated_guest"], "customer_key", source=dim_customer_src + " c")),
        "dim_booking_attr": _with(
            _dim_sql(["meal", "reserved_room_type", "assigned_room_type", "deposit_type", "agent", "company"], "booking_attr_key")
        ),
        "dim_date": _star(
            "SELECT date_key, full_date, year(full_date) AS year, month(full_date) AS month_num, strftime(full_date, '%b') AS month_name, "
            "day(full_date) AS day_of_month, isodow(full_date) AS day_of_week, week(full_date) AS week_of_year, "
            "quarter(full_date) AS quarter_num, CAST(floor((dayofyear(full_date) - (isodow(full_date) - 1) + 9) / 7) AS INTEGER) AS week_mode1 "
            "FROM dim_date"
        ),
        "unknown_member": _star(
            "SELECT date_key, full_date, (SELECT max(date_key) FROM dim_date) AS max_key FROM dim_date WHERE full_date = DATE '1900-01-01'"
        ),
        "lookup_hotel": _star("SELECT d.hotel, h.hotel_key FROM cleaned d JOIN dim_hotel h ON h.hotel_code = d.hotel"),
        "lookup_date": _star(
            "SELECT d.arrival_date, coalesce(dd.date_key, (SELECT date_key FROM dim_date WHERE full_date = DATE '1900-01-01')) AS arrival_date_key "
            "FROM cleaned d LEFT JOIN dim_date dd ON dd.full_date = d.arrival_date"
        ),
        "lookup_market": _star(
            "SELECT d.market_segment, d.distribution_channel, m.market_key FROM cleaned d JOIN dim_market m "
            "ON m.market_segment = d.market_segment AND m.distribution_channel = d.distribution_channel"
        ),
        "lookup_customer": _star(
            "SELECT d.country, d.customer_type, d.is_repeated_guest, c.customer_key FROM cleaned d JOIN dim_customer c "
            "ON c.country = d.country AND coalesce(c.customer_type, '') = coalesce(d.customer_type, '') "
            "AND c.is_repeated_guest = coalesce(d.is_repeated_guest, 0)"
        ),
        "lookup_booking_attr": _star(
            "SELECT d.meal, d.agent, d.company, b.booking_attr_key FROM cleaned d JOIN dim_booking_attr b "
            "ON b.meal = d.meal AND b.reserved_room_type = d.reserved_room_type AND b.assigned_room_type = d.assigned_room_type "
            "AND b.deposit_type = d.deposit_type AND b.agent IS NOT DISTINCT FROM d.agent AND b.company IS NOT DISTINCT FROM d.company"
        ),
        "layer_row_counts": _star(
            "SELECT (SELECT count(*) FROM staging) AS psa_rows, (SELECT count(*) FROM cleaned) AS dwh_rows, (SELECT count(*) FROM fact) AS fact_rows"
        ),
        "fact_reconciliation": _star(
            "SELECT n AS cleaned_rows, n - traced AS dropped, f - traced AS extra, f AS fact_rows FROM "
            "(SELECT (SELECT count(*) FROM cleaned) AS n, (SELECT count(DISTINCT rid) FROM fact) AS traced, (SELECT count(*) FROM fact) AS f) x"
        ),
        "mart_rerun_same_rows": _star(
            "SELECT 'staging' AS table_name, count(*) AS rows FROM staging UNION ALL SELECT 'cleaned', count(*) FROM cleaned "
            "UNION ALL SELECT 'dim_hotel', count(*) FROM dim_hotel UNION ALL SELECT 'dim_date', count(*) FROM dim_date "
            "UNION ALL SELECT 'dim_market', count(*) FROM dim_market UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer "
            "UNION ALL SELECT 'dim_booking_attr', count(*) FROM dim_booking_attr UNION ALL SELECT 'fact_booking', count(*) FROM fact"
        ),
        "build_mart": _star(
            ", resort AS (SELECT f.* FROM fact f JOIN dim_hotel h ON h.hotel_key = f.hotel_key WHERE h.hotel_code = 'Resort Hotel') "
            f"SELECT 'adr_month' AS report, ym AS label, CAST({_cents('num', 'den', 4)} AS DECIMAL(20,2)) AS metric, n AS bookings FROM ("
            "SELECT strftime(d.full_date, '%Y-%m') AS ym, sum(r.adr * r.total_nights) AS num, sum(r.total_nights) AS den, count(*) AS n "
            "FROM resort r JOIN dim_date d ON d.date_key = r.arrival_date_key WHERE r.is_canceled = 0 GROUP BY 1) a "
            f"UNION ALL SELECT 'cancel_by_channel', distribution_channel, CAST({_cents('100 * c', 'n', 0)} AS DECIMAL(20,2)), n FROM ("
            "SELECT m.distribution_channel, sum(r.is_canceled) AS c, count(*) AS n FROM resort r JOIN dim_market m ON m.market_key = r.market_key GROUP BY 1) b "
            f"UNION ALL SELECT 'lead_time_buckets', bucket, CAST(count(*) AS DECIMAL(20,2)), count(*) FROM ("
            f"SELECT {_BUCKET_SQL} AS bucket FROM resort WHERE is_canceled = 0) c GROUP BY bucket"
        ),
        "hotel_spelling_variants": _with(
            "SELECT spelling, group_name, rows FROM ("
            "SELECT spelling, rows, min(trim(spelling)) OVER (PARTITION BY k) AS group_name, count(*) OVER (PARTITION BY k) AS n "
            "FROM (SELECT hotel AS spelling, count(*) AS rows, lower(strip_accents(trim(hotel))) AS k FROM staging "
            "WHERE hotel IS NOT NULL GROUP BY hotel) p) g WHERE n >= 2"
        ),
        "dims_case_insensitive": _with(
            "SELECT row_number() OVER (ORDER BY hotel_code) AS hotel_key, hotel_code, spellings FROM ("
            "SELECT min(hotel) AS hotel_code, count(*) AS spellings FROM (SELECT DISTINCT hotel FROM cleaned WHERE hotel IS NOT NULL) d "
            "GROUP BY lower(strip_accents(hotel))) c"
        ),
        "key_audit": _key_audit_sql(),
        "malformed_records": (
            f"SELECT file_name, line_no, n AS field_count FROM (SELECT file_name, line_no, {_FIELD_COUNT} AS n FROM feed_lines "
            "WHERE line_no <> 1 AND line NOT IN ('', chr(13))) l WHERE n <> 32"
        ),
        "full_refresh": "SELECT 'staging' AS table_name, count(*) AS rows FROM booking_feed",
        "ordered_kpi_reports": (
            "SELECT report, CAST(row_number() OVER (PARTITION BY report ORDER BY metric DESC, label ASC NULLS FIRST) AS INTEGER) AS position, "
            "label, metric, bookings FROM ("
            f"SELECT 'cancel_by_channel' AS report, distribution_channel AS label, CAST({_cents('100 * c', 'n', 0)} AS DECIMAL(20,2)) AS metric, n AS bookings "
            "FROM (SELECT m.distribution_channel, sum(f.is_canceled) AS c, count(*) AS n "
            f"FROM ({_RESORT}) f JOIN wh_dim_market m ON m.market_key = f.market_key GROUP BY 1) a "
            f"UNION ALL SELECT 'lead_time_buckets', bucket, CAST(count(*) AS DECIMAL(20,2)), count(*) FROM ("
            f"SELECT {_BUCKET_SQL} AS bucket FROM ({_RESORT}) f WHERE is_canceled = 0) b GROUP BY bucket) r"
        ),
        "publish_views": (
            f"SELECT 'v_fact_booking_resort' AS view_name, count(*) AS rows FROM ({_RESORT}) a "
            f"UNION ALL SELECT 'v_booking_active_resort', count(*) FROM ({_RESORT}) b WHERE is_canceled = 0 "
            f"UNION ALL SELECT 'v_kpi_adr_month_resort', count(DISTINCT strftime(d.full_date, '%Y-%m')) FROM ({_RESORT}) c "
            "JOIN wh_dim_date d ON d.date_key = c.arrival_date_key WHERE c.is_canceled = 0 "
            f"UNION ALL SELECT 'v_kpi_cancel_by_channel_resort', count(DISTINCT coalesce(m.distribution_channel, chr(0))) FROM ({_RESORT}) e "
            "JOIN wh_dim_market m ON m.market_key = e.market_key "
            f"UNION ALL SELECT 'v_kpi_leadtime_buckets_resort', count(DISTINCT {_BUCKET_SQL}) FROM ({_RESORT}) g WHERE is_canceled = 0"
        ),
        "repeated_feed_rows": (
            "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows, count(*) AS distinct_rows, "
            "count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS surplus "
            f"FROM (SELECT count(*) AS n FROM booking_feed GROUP BY {', '.join(RAW_COLUMNS)}) g"
        ),
        "feed_file_profile": (
            "SELECT file_name, "
            "count(*) FILTER (WHERE line_no <> 1 AND NOT blank) AS records, "
            "count(*) FILTER (WHERE line_no <> 1 AND NOT blank AND n < 32) AS short_records, "
            "count(*) FILTER (WHERE line_no <> 1 AND NOT blank AND n > 32) AS long_records, "
            "count(*) FILTER (WHERE blank) AS blank_lines, "
            "coalesce(bool_or(line_no = 1 AND suffix(line, chr(13))), false) AS crlf "
            "FROM (SELECT file_name, line_no, line, line IN ('', chr(13)) AS blank, "
            "length(regexp_replace(regexp_replace(line, '\\r$', ''), '\"([^\"]|\"\")*\"', '', 'g')) "
            "- length(replace(regexp_replace(regexp_replace(line, '\\r$', ''), '\"([^\"]|\"\")*\"', '', 'g'), ',', '')) + 1 AS n "
            "FROM feed_lines) l GROUP BY file_name"
        ),
        "csv_load": (
            f"SELECT file_name, line_no,\n  {csv_cols}\nFROM (SELECT file_name, line_no, {_FIELDS} AS f FROM feed_lines "
            "WHERE line_no <> 1 AND line NOT IN ('', chr(13))) l"
        ),
        "total_nights_check": (
            "SELECT CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE total_nights IS NOT NULL AND "
            "total_nights <> coalesce(stays_weekend_nights, 0) + coalesce(stays_week_nights, 0)) END AS bad_total FROM wh_fact_booking"
        ),
        "calendar_coverage": "SELECT count(*) AS dim_date_rows, min(full_date) AS min_date, max(full_date) AS max_date FROM wh_dim_date",
        "dimension_counts": (
            "SELECT 'dim_hotel' AS dim, count(*) AS rows_count FROM wh_dim_hotel UNION ALL "
            "SELECT 'dim_date', count(*) FROM wh_dim_date UNION ALL SELECT 'dim_market', count(*) FROM wh_dim_market UNION ALL "
            "SELECT 'dim_customer', count(*) FROM wh_dim_customer UNION ALL SELECT 'dim_booking_attr', count(*) FROM wh_dim_booking_attr"
        ),
        "duplicate_keys": (
            "SELECT (SELECT count(*) FROM (SELECT 1 FROM wh_dim_market GROUP BY market_segment, distribution_channel HAVING count(*) > 1)) AS dup_market_pairs, "
            "(SELECT count(*) FROM (SELECT 1 FROM wh_dim_booking_attr GROUP BY meal, reserved_room_type, assigned_room_type, deposit_type, agent, company "
            "HAVING count(*) > 1)) AS dup_battr_rows"
        ),
        "orphan_audit": " UNION ALL ".join(
            f"SELECT '{fk}' AS fk, count(*) FILTER (WHERE {fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {dim} WHERE {pk} IS NOT NULL)) AS orphans FROM wh_fact_booking"
            for fk, dim, pk in (
                ("hotel_key", "wh_dim_hotel", "hotel_key"),
                ("arrival_date_key", "wh_dim_date", "date_key"),
                ("market_key", "wh_dim_market", "market_key"),
                ("customer_key", "wh_dim_customer", "customer_key"),
                ("booking_attr_key", "wh_dim_booking_attr", "booking_attr_key"),
            )
        ),
        "room_revenue": (
            "SELECT booking_key, is_canceled, adr, total_nights, CAST(CASE WHEN is_canceled = 1 THEN 0 "
            "ELSE coalesce(adr, 0) * coalesce(total_nights, 0) END AS DECIMAL(14,4)) AS revenue FROM wh_fact_booking"
        ),
        "lead_time_bucket": f"SELECT booking_key, lead_time, {_BUCKET_SQL} AS bucket FROM wh_fact_booking",
        "resort_scope": _RESORT,
        "active_bookings": f"SELECT * FROM ({_RESORT}) r WHERE is_canceled = 0",
        "fact_enrich_date": (
            "SELECT f.booking_key, d.full_date, d.year, d.month_num, d.quarter_num FROM wh_fact_booking f "
            "JOIN wh_dim_date d ON d.date_key = f.arrival_date_key"
        ),
        "fact_enrich_market": (
            "SELECT f.booking_key, m.market_segment, m.distribution_channel FROM wh_fact_booking f "
            "JOIN wh_dim_market m ON m.market_key = f.market_key"
        ),
        "revenue_by_status": (
            "SELECT is_canceled, count(*) AS bookings, CAST(round(sum(est_room_revenue), 2) AS DECIMAL(23,2)) AS revenue "
            "FROM wh_fact_booking GROUP BY is_canceled"
        ),
        "kpi_adr_month": (
            f"SELECT ym, CAST({_cents('num', 'den', 4)} AS DECIMAL(12,2)) AS adr FROM ("
            "SELECT strftime(d.full_date, '%Y-%m') AS ym, sum(f.adr * f.total_nights) AS num, sum(f.total_nights) AS den "
            f"FROM ({_RESORT}) f JOIN wh_dim_date d ON d.date_key = f.arrival_date_key WHERE f.is_canceled = 0 GROUP BY 1) a"
        ),
        "kpi_cancel_by_channel": (
            f"SELECT distribution_channel, CAST({_cents('100 * c', 'n', 0)} AS DECIMAL(7,2)) AS cancel_pct, n AS bookings FROM ("
            "SELECT m.distribution_channel, sum(f.is_canceled) AS c, count(*) AS n "
            f"FROM ({_RESORT}) f JOIN wh_dim_market m ON m.market_key = f.market_key GROUP BY 1) a"
        ),
        "kpi_lead_time_buckets": f"SELECT {_BUCKET_SQL} AS bucket, count(*) AS bookings FROM ({_RESORT}) f WHERE is_canceled = 0 GROUP BY 1",
        "kpi_adr_month_by_hotel": (
            f"SELECT hotel_code, ym, CAST({_cents('num', 'den', 4)} AS DECIMAL(12,2)) AS adr FROM ("
            "SELECT h.hotel_code, strftime(d.full_date, '%Y-%m') AS ym, sum(f.adr * f.total_nights) AS num, sum(f.total_nights) AS den "
            "FROM wh_fact_booking f JOIN wh_dim_hotel h ON h.hotel_key = f.hotel_key JOIN wh_dim_date d ON d.date_key = f.arrival_date_key "
            "WHERE f.is_canceled = 0 GROUP BY 1, 2) a"
        ),
        "kpi_cancel_by_hotel_channel": (
            f"SELECT hotel_code, distribution_channel, CAST({_cents('100 * c', 'n', 0)} AS DECIMAL(7,2)) AS cancel_pct, n AS bookings FROM ("
            "SELECT h.hotel_code, m.distribution_channel, sum(f.is_canceled) AS c, count(*) AS n FROM wh_fact_booking f "
            "JOIN wh_dim_hotel h ON h.hotel_key = f.hotel_key JOIN wh_dim_market m ON m.market_key = f.market_key GROUP BY 1, 2) a"
        ),
        "clustered_fact_write": "SELECT booking_key, hotel_key, arrival_date_key, is_canceled, adr, est_room_revenue FROM wh_fact_booking",
    }
    queries["mart_audit_suite"] = (
        f"SELECT 'total_nights' AS \"check\", 'bad_total' AS subject, bad_total AS value FROM ({queries['total_nights_check']}) a "
        f"UNION ALL SELECT 'calendar', 'dim_date_rows', dim_date_rows FROM ({queries['calendar_coverage']}) b "
        f"UNION ALL SELECT 'dimension_count', dim, rows_count FROM ({queries['dimension_counts']}) c "
        f"UNION ALL SELECT 'duplicates', 'dup_market_pairs', dup_market_pairs FROM ({queries['duplicate_keys']}) d "
        f"UNION ALL SELECT 'duplicates', 'dup_battr_rows', dup_battr_rows FROM ({queries['duplicate_keys']}) e "
        f"UNION ALL SELECT 'key', table_name || ':' || rule || ':' || column_names, violations FROM ({queries['key_audit']}) f "
        f"UNION ALL SELECT 'orphans', fk, orphans FROM ({queries['orphan_audit']}) g"
    )
    queries["feed_profile_suite"] = _with(
        "SELECT 'rows' AS \"check\", 'psa_rows' AS subject, count(*) AS value, NULL::DATE AS first_date, NULL::DATE AS last_date FROM staging "
        "UNION ALL SELECT 'rows', 'dwh_rows', count(*), NULL, NULL FROM cleaned "
        "UNION ALL SELECT 'hotel', coalesce(hotel, '(null)'), count(*), NULL, NULL FROM staging GROUP BY hotel "
        "UNION ALL SELECT 'missing', 'null_children', sum(CASE WHEN children IS NULL THEN 1 ELSE 0 END), NULL, NULL FROM staging "
        "UNION ALL SELECT 'missing', 'null_agent', sum(CASE WHEN agent IS NULL OR agent = 0 THEN 1 ELSE 0 END), NULL, NULL FROM staging "
        "UNION ALL SELECT 'missing', 'null_company', sum(CASE WHEN company IS NULL OR company = 0 THEN 1 ELSE 0 END), NULL, NULL FROM staging "
        "UNION ALL SELECT 'arrival', 'null_arrival', sum(CASE WHEN arrival_date IS NULL THEN 1 ELSE 0 END), min(arrival_date), max(arrival_date) FROM cleaned"
    )
    return queries
