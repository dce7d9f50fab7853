"""DuckDB fragments shared by the DuckDB statements of several jobs.

They restate, in DuckDB, how raw failure and work-order rows are cleaned, so that each
job's statement can start from the same typed rows.
"""

from upkeep.functions.months import MONTHS
from upkeep.functions.rules import AREA_RULES, DEFAULT_AREA


# DuckDB's \s lacks U+000B and U+0085, and \p{Z} adds the Unicode spaces: together they
# are the white space the library trims.
D_SPACE = "[\\s\\v\\x{85}\\p{Z}]"


def _d_strip(x: str) -> str:
    return f"regexp_replace({x}, '^{D_SPACE}+|{D_SPACE}+$', '', 'g')"


def _d_norm(x: str) -> str:
    return f"coalesce(upper({_d_strip(x)}), 'NAN')"


D_MONTHS = "['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SEPTIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE']"

FAILURES_SQL = f"""
WITH raw AS (
  SELECT {_d_norm('month_name')} AS month_name, {_d_norm('area')} AS area, {_d_norm('site')} AS site,
         {_d_norm('failure_type')} AS failure_type, {_d_strip('repair_min')} AS repair_txt
  FROM failure_log)
SELECT month_name,
       CAST(nullif(list_position({D_MONTHS}, month_name), 0) AS INTEGER) AS month_num,
       area, site, failure_type,
       CASE WHEN regexp_full_match(repair_txt, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(repair_txt AS DOUBLE) END AS repair_min
FROM raw
"""

def _d_month_case(x: str) -> str:
    stem = f"regexp_replace(upper(regexp_extract({x}, '([^/\\\\]*)$', 1)), '\\.[^.]*$', '')"
    whens = " ".join(f"WHEN contains({stem}, '{m}') THEN '{m}'" for m in MONTHS)
    return f"CASE {whens} ELSE 'SIN_MES' END"


def _d_area_case(x: str) -> str:
    whens = " ".join(f"WHEN contains(upper({x}), '{k}') THEN '{v}'" for k, v in AREA_RULES)
    return f"CASE {whens} ELSE '{DEFAULT_AREA}' END"


_D_TS = (f"CASE WHEN regexp_full_match({_d_strip('scheduled_finish')}, "
         "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') "
         f"THEN try_cast({_d_strip('scheduled_finish')} AS TIMESTAMP) END")

WORK_ORDERS_SQL = f"""
SELECT source_file, {_d_month_case('source_file')} AS month_name, wonum, location_code,
       {_d_area_case('location_code')} AS area, {_D_TS} AS scheduled_finish,
       description, status, worktype
FROM work_orders
"""

_D_FAILURE_MONTHS = """
SELECT DISTINCT ['ENERO','FEBRERO','MARZO','ABRIL','MAYO','JUNIO','JULIO','AGOSTO','SEPTIEMBRE','OCTUBRE','NOVIEMBRE','DICIEMBRE'][month_num] AS month_name
FROM ({failures}) WHERE month_num IS NOT NULL
"""


def _failure_months_sql() -> str:
    return _D_FAILURE_MONTHS.format(failures=FAILURES_SQL)


FILTER_WORK_ORDERS_SQL = f"""
SELECT source_file, month_name, wonum, location_code, area, scheduled_finish
FROM ({WORK_ORDERS_SQL}) WHERE month_name IN ({_failure_months_sql()})
"""

