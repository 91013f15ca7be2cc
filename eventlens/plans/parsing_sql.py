"""DuckDB SQL that restates the typed-ingest rules, shared by the jobs' reference SQL.

Each constant is a list of CTEs ending in a view named ``valid`` with the typed
columns; the job SQL appends its own CTEs and final SELECT.
"""

# Strip leading and trailing characters U+0000..U+0020.
_STRIP = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_INT = "CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS {t}) END"
_DEC = ("CASE WHEN regexp_full_match({x}, '[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)') "
        "THEN TRY_CAST({x} AS DOUBLE) END")


def _s(x: str) -> str:
    return _STRIP.format(x=x)


def _i(x: str, t: str) -> str:
    return _INT.format(x=x, t=t)


BEHAVIOR_VALID_SQL = f"""
b_split AS (
  SELECT line_no, recv_ts, string_split(line, ',') AS p FROM behavior_log
), b_fields AS (
  SELECT line_no, recv_ts,
    {_i(_s('p[1]'), 'BIGINT')} AS user_id,
    {_i(_s('p[2]'), 'BIGINT')} AS item_id,
    {_i(_s('p[3]'), 'INTEGER')} AS category_id,
    {_s('p[4]')} AS behavior,
    {_i(_s('p[5]'), 'BIGINT')} AS ts_s
  FROM b_split WHERE len(p) >= 5
), valid AS (
  SELECT * FROM b_fields
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL
    AND behavior IS NOT NULL AND ts_s IS NOT NULL
)"""


def sensor_valid_sql(trim: bool) -> str:
    ident = _s("p[1]") if trim else "p[1]"
    ts_txt = _s("p[2]") if trim else "p[2]"
    return f"""
s_split AS (
  SELECT line_no, arrival_ts, string_split(line, ',') AS p FROM sensor_log
), s_fields AS (
  SELECT line_no, arrival_ts, {ident} AS id,
    {_i(ts_txt, 'BIGINT')} AS ts,
    {_DEC.format(x=_s('p[3]'))} AS temperature
  FROM s_split WHERE len(p) >= 3
), valid AS (
  SELECT * FROM s_fields WHERE id IS NOT NULL AND ts IS NOT NULL AND temperature IS NOT NULL
)"""
