"""Shared pieces of the DuckDB oracle SQL: the distributor join rule."""


def lookup_cte(source: str) -> str:
    """CTEs ``lookup`` (dimension rows that can join, with the integer their
    text code denotes) and ``joined`` (rows of ``source`` joined to them)."""
    return r"""
lookup AS (
  SELECT distributor_code AS dim_code, distributor_name,
         CASE WHEN regexp_matches(trim(distributor_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                  '^[+-]?[0-9]+(\.[0-9]+)?$')
              THEN TRY_CAST(regexp_extract(trim(distributor_code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                           '^[+-]?[0-9]+') AS INTEGER) END AS code_value
  FROM distributors),
joined AS (
  SELECT s.*, l.dim_code, l.distributor_name
  FROM """ + source + """ s JOIN lookup l ON s.distributor_code = l.code_value)"""


LOOKUP_CTE = lookup_cte("sale_facts")
