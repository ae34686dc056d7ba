"""DuckDB SQL fragments shared by the ``*_SQL`` constants; most mirror the file parsing logic."""

from shelflake.schema import DERIVED_COLUMNS, MEASURES, MONTH_NUMBERS, SILVER_COLUMNS

TOTALS = "sum(sales_units) AS total_sales_units, sum(sales_rub) AS total_sales_rub"
SUMMARY = f"count(*) AS row_count, {TOTALS}"

SALES_WITH_PACK_WEIGHT = r"""
SELECT *, coalesce(TRY_CAST(p.packs AS INT), 1) * TRY_CAST(replace(p.size, ',', '.') AS DECIMAL(24, 9))
    * if(p.unit = 'кг', 1000, 1) AS weight
FROM (
    SELECT *, regexp_extract(grammage, '^(?:(\d+)x)?(\d+(?:[.,]\d+)?) ?(г|гр|кг)?$', ['packs', 'size', 'unit']) AS p
    FROM silver_sales)"""

DELIVERIES_CTES = """
deliveries AS (
    SELECT *, ends_with(file_name, '.csv') AS is_csv, string_split(file_name[:-5], '_') AS tokens,
        CASE WHEN is_csv AND len(tokens) = 3 AND NOT list_contains(tokens, '')
            THEN array_to_string(list_reverse(tokens), '/') END AS delivery_key
    FROM landing_files),
winners AS (
    SELECT delivery_key AS object_key, upload_id, content FROM deliveries WHERE delivery_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY delivery_key ORDER BY arrived_at DESC, upload_id DESC) = 1)"""

LANDED_CTES = f"""{DELIVERIES_CTES},
storable AS (FROM winners WHERE NOT list_has_any(string_split(object_key, '/'), ['.', '..'])),
landed AS (
    SELECT object_key, coalesce(w.content, b.content) AS content, b.content AS old_content, upload_id
    FROM storable w FULL JOIN bronze_objects b USING (object_key))"""

# Defines json_lines (``line`` is null for invalid JSON), json_objects, json_headers and json_cells.
# Numbers are quoted to preserve their original formatting.
PARSED_JSON_CTES = r"""
json_lines AS MATERIALIZED (
    SELECT object_key, row_number() OVER () AS n,
        if(json_valid(text), regexp_replace(text, '([^\\]": *)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'), NULL) AS line
    FROM (SELECT object_key, unnest(string_split(ltrim(content, chr(65279)), chr(10))) AS text FROM json_exports)
    WHERE trim(text, ' ' || chr(13)) != ''),
json_objects AS MATERIALIZED (FROM json_lines WHERE json_type(line) = 'OBJECT'),
json_headers AS (SELECT DISTINCT object_key, unnest(json_keys(line)) AS header FROM json_objects),
json_cells AS (
    SELECT object_key, n, header, nullif(json_extract_string(line, '/' || header), '') AS value
    FROM json_objects LEFT JOIN json_headers USING (object_key))"""


def key_year(key: str) -> str:
    """Return SQL that extracts the year from an object key."""
    return f"list_filter(string_split({key}, '/'), lambda s: regexp_full_match(s, '[0-9]{{4}}'))[-1]::INT"


def key_month(key: str) -> str:
    """Return SQL that extracts the month number from an object key."""
    month_names = list(MONTH_NUMBERS)
    month_numbers = list(MONTH_NUMBERS.values())
    month_name_expr = f"list_filter(string_split(lower({key}), '/'), lambda s: list_contains({month_names}, s))[-1]"
    return f"{month_numbers}[list_position({month_names}, {month_name_expr})]"


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, yielding null for invalid input."""
    return f"CASE WHEN regexp_full_match({expr}, '[-+ .0-9eE]+') THEN TRY_CAST({expr} AS DOUBLE) END"


def date(expr: str, pattern: str = "%Y-%m-%d") -> str:
    """Return SQL that parses ``expr`` as a date, yielding null unless it matches ``pattern`` exactly."""
    parsed_expr = f"try_strptime({expr}, '{pattern}')"
    return f"CASE WHEN strftime({parsed_expr}, '{pattern}') = {expr} THEN {parsed_expr}::DATE END"


def parsed_csv_ctes(source: str = "bronze_objects") -> str:
    """Return the CTEs ``lines`` (header at ``n = 1``), ``headers`` and ``cells`` (one row per data line and column)."""
    return f"""
    lines AS (
        SELECT object_key, n, line, list_transform(
            regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1), lambda f: nullif(trim(f, '"'), '')) AS fields
        FROM (
            SELECT object_key, unnest(texts) AS line, generate_subscripts(texts, 1) AS n
            FROM (
                SELECT object_key, list_filter(
                    regexp_split_to_array(regexp_replace(content, '^' || chr(65279), ''), '\\r?\\n'),
                    lambda l: trim(l, ' ') != '') AS texts
                FROM {source}))),
    headers AS (
        SELECT object_key, (i - 1)::INT AS position, coalesce(field, '_c' || (i - 1)) AS header
        FROM (SELECT object_key, unnest(fields) AS field, generate_subscripts(fields, 1) AS i FROM lines WHERE n = 1)),
    cells AS (
        SELECT object_key, n, position, header, fields[position + 1] AS value
        FROM lines JOIN headers USING (object_key) WHERE n > 1)"""


def typed_rows_ctes(lenient: bool = False) -> str:
    """Return the CTEs that convert ``headers`` and ``cells`` to the silver schema.

    Defines ``mapped``, ``rejected``, ``texts`` (raw strings with silver column names), ``typed`` and ``loaded``.
    """
    header_template = "lower(trim({}, ' '))" if lenient else "{}"
    input_columns = [name for name in SILVER_COLUMNS if name not in DERIVED_COLUMNS]
    number_template = (
        "replace(replace(replace({}, ' ', ''), chr(160), ''), ',', '.')"
        if lenient
        else "{}"
    )
    date_expr = (
        f"coalesce({date('period')}, {date('period', '%d.%m.%Y')})"
        if lenient
        else date("period")
    )
    column_exprs = {name: number(number_template.format(name)) for name in MEASURES} | {
        "period": "day::VARCHAR",
        "year": f"if(dated, year(day), {key_year('object_key')})::INT",
        "month": f"if(dated, month(day), {key_month('object_key')})::INT",
        "source_file": "object_key",
    }
    return f"""
    mapped AS (
        SELECT h.*, (
            SELECT if(count(DISTINCT column_name) = 1, min(column_name), NULL) FROM header_aliases a
            WHERE {header_template.format("a.header")} = {header_template.format("h.header")}) AS column_name
        FROM headers h),
    rejected AS (SELECT object_key FROM mapped GROUP BY ALL HAVING count(DISTINCT column_name) < count(*)),
    texts AS (
        SELECT object_key, n, bool_or(column_name = 'period') AS dated,
            {", ".join(f"max(value) FILTER (column_name = '{name}') AS {name}" for name in input_columns)}
        FROM cells ANTI JOIN rejected USING (object_key) LEFT JOIN mapped USING (object_key, header)
        GROUP BY object_key, n),
    typed AS (
        SELECT n, {", ".join(f"{column_exprs.get(name, name)} AS {name}" for name in SILVER_COLUMNS)}
        FROM (SELECT *, {date_expr} AS day FROM texts)),
    loaded AS (SELECT * EXCLUDE (n) FROM typed)"""


def loaded_csv_ctes(source: str = "bronze_objects", lenient: bool = False) -> str:
    """Return the combined CTEs from ``parsed_csv_ctes`` and ``typed_rows_ctes``."""
    return f"{parsed_csv_ctes(source)}, {typed_rows_ctes(lenient)}"


INVALID_NUMBER_PREDICATE = " OR ".join(
    f"(texts.{name} IS NOT NULL AND {number(f'texts.{name}')} IS NULL)"
    for name in MEASURES
)
