"""Reference SQL for the ID, de-duplication and word-count jobs (tests run it on DuckDB).

The ID checks here use DuckDB's own date cast for the birth date and a list expression for
the weighted sum, a formulation independent of the Spark column expressions.
"""

# Normalised value: upper-case, then outer U+0020 spaces removed.
_NORM = "trim(upper(idcard), ' ')"

_FORMAT_BAD = f"""(length({_NORM}) <> 18 OR substr({_NORM}, 1, 2) NOT IN (
  '11','12','13','14','15','21','22','23','31','32','33','34','35','36','37',
  '41','42','43','44','45','46','50','51','52','53','54','61','62','63','64','65',
  '71','81','82','91'))"""

_DATE_BAD = f"""(NOT regexp_full_match(substr({_NORM}, 7, 8), '[0-9]{{8}}')
  OR coalesce(TRY_CAST(substr({_NORM}, 7, 4) AS INTEGER), 0) < 1
  OR TRY_CAST(substr({_NORM}, 7, 4) || '-' || substr({_NORM}, 11, 2) || '-'
              || substr({_NORM}, 13, 2) AS DATE) IS NULL)"""

_CHECK_BAD = f"""(NOT regexp_full_match(substr({_NORM}, 1, 17), '[0-9]{{17}}')
  OR substr({_NORM}, 18, 1) <> substr('10X98765432', CAST(list_sum(list_transform(
       range(17), lambda i: (ascii(substr({_NORM}, i + 1, 1)) - 48)
                        * [7,9,10,5,8,4,2,1,6,3,7,9,10,5,8,4,2][i + 1])) % 11 AS INTEGER) + 1, 1))"""

INVALID_ID_FORMAT_SQL = f"""
SELECT card_row_id, {_NORM} AS idcard FROM id_register
WHERE idcard IS NOT NULL AND {_FORMAT_BAD}"""

INVALID_ID_BIRTH_DATE_SQL = f"""
SELECT card_row_id, {_NORM} AS idcard FROM id_register
WHERE idcard IS NOT NULL AND NOT {_FORMAT_BAD} AND {_DATE_BAD}"""

INVALID_ID_CHECKSUM_SQL = f"""
SELECT card_row_id, {_NORM} AS idcard FROM id_register
WHERE idcard IS NOT NULL AND NOT {_FORMAT_BAD} AND NOT {_DATE_BAD} AND {_CHECK_BAD}"""

ID_CARD_AUDIT_SQL = f"""
SELECT card_row_id, customer_number, {_NORM} AS idcard,
  CASE WHEN idcard IS NULL THEN 'missing'
       WHEN length({_NORM}) <> 18 THEN 'length'
       WHEN {_FORMAT_BAD} THEN 'province'
       WHEN {_DATE_BAD} THEN 'birth_date'
       WHEN {_CHECK_BAD} THEN 'check'
  END AS failure
FROM id_register"""

ID_SHARED_NUMBERS_SQL = f"""
SELECT {_NORM} AS idcard, count(DISTINCT customer_number) AS n_holders, count(*) AS n_rows
FROM id_register
WHERE idcard IS NOT NULL AND NOT {_FORMAT_BAD} AND NOT {_DATE_BAD} AND NOT {_CHECK_BAD}
GROUP BY 1
HAVING count(DISTINCT customer_number) >= 2"""

DEDUP_GROUP_MIN_SQL = """
SELECT name, address, min(id) AS min_id FROM contact_list GROUP BY name, address"""

WORD_COUNT_SELECT_SQL = """
SELECT word, count(*) AS cnt
FROM (SELECT unnest(string_split(line, ' ')) AS word FROM note_lines WHERE line IS NOT NULL)
GROUP BY word"""

WORD_COUNT_LATERAL_SQL = WORD_COUNT_SELECT_SQL
