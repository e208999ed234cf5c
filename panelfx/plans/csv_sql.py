"""Reference SQL (DuckDB dialect) for the CSV-line jobs, over views named
``panel_csv_lines`` and ``txn_csv_lines``."""

from panelfx.plans.panel_sql import BASELINE_ATT_SUMMARY

_FIELD = r"""'(?:^|,)("(?:[^"]|"")*"|[^,"]*)'"""
_PANEL_HEADER = ("unit_id,time,outcome,ever_treated,treat_time,event_time,region,sector,size,digital_index,"
                 "productivity_index,credit_score")


def _unq(i: int) -> str:
    f = f"raw[{i}]"
    return f"""(CASE WHEN length({f}) >= 2 AND {f} LIKE '"%"' THEN replace(substr({f}, 2, length({f}) - 2), '""', '"') ELSE {f} END)"""


_INT = r"'^[+-]?[0-9]+(\.0*)?$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"

PANEL_PARSE_CTE = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS text FROM panel_csv_lines
), s AS (
  SELECT *, regexp_extract_all(text, """ + _FIELD + r""", 1) AS raw FROM l
  WHERE text <> '' AND text <> '""" + _PANEL_HEADER + r"""'
), f AS (
  SELECT file_name, line_no, len(raw) = 12 AND array_to_string(raw, ',') = text AS well_formed,
         """ + ", ".join(f"{_unq(i + 1)} AS f{i}" for i in range(12)) + r"""
  FROM s
), v AS (
  SELECT *,
    well_formed
    AND regexp_matches(f0, """ + _INT + r""") AND TRY_CAST(regexp_extract(f0, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL
    AND regexp_matches(f1, """ + _INT + r""") AND TRY_CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL
    AND (f2 = '' OR lower(f2) = 'nan' OR regexp_matches(f2, """ + _NUM + r"""))
    AND regexp_matches(f3, """ + _INT + r""")
    AND (f4 = '' OR regexp_matches(f4, """ + _INT + r"""))
    AND (f5 = '' OR regexp_matches(f5, """ + _INT + r"""))
    AND regexp_matches(f8, """ + _NUM + r""") AND regexp_matches(f9, """ + _NUM + r""")
    AND regexp_matches(f10, """ + _NUM + r""") AND regexp_matches(f11, """ + _NUM + r""") AS ok
  FROM f
), typed AS (
  SELECT DISTINCT
    CAST(regexp_extract(f0, '^([+-]?[0-9]+)', 1) AS BIGINT) AS unit_id,
    CAST(regexp_extract(f1, '^([+-]?[0-9]+)', 1) AS INTEGER) AS time,
    CASE WHEN f2 = '' OR lower(f2) = 'nan' THEN NULL ELSE CAST(f2 AS DOUBLE) END AS outcome,
    CAST(regexp_extract(f3, '^([+-]?[0-9]+)', 1) AS INTEGER) AS ever_treated,
    CASE WHEN f4 = '' THEN NULL ELSE CAST(regexp_extract(f4, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS treat_time,
    CASE WHEN f5 = '' THEN NULL ELSE CAST(regexp_extract(f5, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS event_time,
    f6 AS region, f7 AS sector, CAST(f8 AS DOUBLE) AS size, CAST(f9 AS DOUBLE) AS digital_index,
    CAST(f10 AS DOUBLE) AS productivity_index, CAST(f11 AS DOUBLE) AS credit_score
  FROM v WHERE ok
), keyed AS (
  SELECT * FROM typed WHERE (unit_id, time) IN (
    SELECT (unit_id, time) FROM typed GROUP BY unit_id, time HAVING count(*) = 1)
)
"""

PANEL_CSV_INGEST = PANEL_PARSE_CTE + """
SELECT * FROM keyed
"""

# The summary over the parsed panel: the panel CTE reads the typed rows.
PANEL_CSV_BASELINE_ATT = PANEL_PARSE_CTE.rstrip().rstrip(")").rstrip() + """
), panel_cells AS (SELECT * FROM keyed)
""" + BASELINE_ATT_SUMMARY.replace("\nWITH cells AS (", ", cells AS (", 1)

_TXN_FIELDS = ["txn_id", "customer_id", "ts", "age", "income_band", "tenure", "past_txn_count", "amount",
               "merchant_type", "channel", "region", "hour", "day_of_week", "week", "is_foreign", "card_present",
               "high_risk_merchant", "is_night", "is_weekend", "risk_score", "fraud", "loss_amount"]
_TXN_INT = {"txn_id": "BIGINT", "customer_id": "BIGINT", "age": "INTEGER", "tenure": "INTEGER",
            "past_txn_count": "INTEGER", "hour": "INTEGER", "day_of_week": "INTEGER", "week": "INTEGER",
            "is_foreign": "INTEGER", "card_present": "INTEGER", "high_risk_merchant": "INTEGER",
            "is_night": "INTEGER", "is_weekend": "INTEGER", "fraud": "INTEGER"}
_TXN_DBL = ["amount", "risk_score", "loss_amount"]
_TXN_TEXT = ["income_band", "merchant_type", "channel", "region"]
_TS_PLAIN = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$'"
_TS_ISO = r"'^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]{1,6})Z$'"


def _txn_value(c: str) -> str:
    if c == "ts":
        return (f"CASE WHEN regexp_matches(ts, {_TS_PLAIN}) THEN try_strptime(ts || '.000000', '%Y-%m-%d %H:%M:%S.%f') "
                f"WHEN regexp_matches(ts, {_TS_ISO}) THEN try_strptime(regexp_extract(ts, {_TS_ISO}, 1) || ' ' || "
                f"regexp_extract(ts, {_TS_ISO}, 2) || '.' || rpad(regexp_extract(ts, {_TS_ISO}, 3), 6, '0'), "
                f"'%Y-%m-%d %H:%M:%S.%f') END")
    if c in _TXN_INT:
        return f"CASE WHEN lower({c}) IN ('', 'na', 'nan', 'null') THEN NULL ELSE TRY_CAST({c} AS {_TXN_INT[c]}) END"
    if c in _TXN_DBL:
        return f"CASE WHEN lower({c}) IN ('', 'na', 'nan', 'null') THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"
    return f"CASE WHEN lower({c}) IN ('', 'na', 'nan', 'null') THEN NULL ELSE lower({c}) END"


def _txn_ok(c: str) -> str:
    null = f"lower({c}) IN ('', 'na', 'nan', 'null')"
    if c == "ts":
        return f"(NOT {null} AND ({_txn_value('ts')}) IS NOT NULL)"
    if c in _TXN_INT:
        ok = f"(regexp_matches({c}, '^[+-]?[0-9]+$') AND TRY_CAST({c} AS {_TXN_INT[c]}) IS NOT NULL)"
    elif c in _TXN_DBL:
        ok = rf"(regexp_matches({c}, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND TRY_CAST({c} AS DOUBLE) IS NOT NULL)"
    else:
        return "true"
    if c in ("txn_id", "customer_id"):
        return f"(NOT {null} AND {ok})"
    return f"({null} OR {ok})"


# All white space.
_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

TXN_CSV_INGEST = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '') AS text FROM txn_csv_lines
), s AS (
  SELECT *, regexp_extract_all(text, """ + _FIELD + r""", 1) AS raw FROM l
  WHERE text <> '' AND text <> '""" + ",".join(_TXN_FIELDS) + r"""'
), f AS (
  SELECT file_name, line_no, len(raw) = 22 AND array_to_string(raw, ',') = text AS well_formed,
         """ + ", ".join(f"trim({_unq(i + 1)}, {_BLANKS}) AS {c}" for i, c in enumerate(_TXN_FIELDS)) + r"""
  FROM s
), v AS (
  SELECT *, well_formed AND """ + " AND ".join(_txn_ok(c) for c in _TXN_FIELDS) + r""" AS ok FROM f
), typed AS (
  SELECT DISTINCT """ + ", ".join(f"{_txn_value(c)} AS {c}" for c in _TXN_FIELDS) + r"""
  FROM v WHERE ok
)
SELECT * FROM typed WHERE txn_id IN (SELECT txn_id FROM typed GROUP BY txn_id HAVING count(*) = 1)
"""
