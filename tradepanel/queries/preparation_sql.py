"""DuckDB SQL equivalents of the `preparation` queries, over views named after the source tables."""


def zero_pad_sql(code_expr: str) -> str:
    """Return SQL that left-pads a product code with zeros to at least four characters."""
    return f"CASE WHEN length({code_expr}) < 4 THEN lpad({code_expr}, 4, '0') ELSE {code_expr} END"


def singularize_flow_sql(flow_expr: str) -> str:
    """Return SQL converting a trade flow label to its singular form."""
    return f"CASE {flow_expr} WHEN 'Exports' THEN 'Export' WHEN 'Imports' THEN 'Import' ELSE {flow_expr} END"


def prepare_trade_sql(customs_relation: str) -> str:
    """Return SQL building the prepared trade table from a relation of customs lines."""
    return f"""
    WITH sums AS (
        SELECT reporter, month_id, trade_flow_name, country_id, country_name,
               left(product_id, 4) AS product_id_hs4, coalesce(sum(trade_value), 0) AS trade_value
        FROM {customs_relation} WHERE {IS_COMPLETE_LINE} GROUP BY ALL
    ), counts AS (
        SELECT reporter, month_id, country_id, country_name,
               count(DISTINCT product_id_hs4) AS nb_product
        FROM sums GROUP BY ALL
    ), names AS (
        SELECT * FROM hs4_names QUALIFY row_no = max(row_no) OVER (PARTITION BY product_id_hs4)
    )
    SELECT sums.*, nb_product, product_name_hs4
    FROM sums JOIN counts USING (reporter, month_id, country_id, country_name)
    LEFT JOIN names USING (product_id_hs4)
    WHERE nb_product > 200
    """


def _text_field_sql(field_name: str, header_offset: int) -> str:
    return f"nullif(fields[nullif(list_position(header, '{field_name}') - {header_offset}, 0)], '')"


def _numeric_field_sql(field_name: str, header_offset: int) -> str:
    value_expr = f"TRY_CAST({_text_field_sql(field_name, header_offset)} AS DOUBLE)"
    return f"CASE WHEN isfinite({value_expr}) THEN {value_expr} END"


def _row_columns_sql(header_offset: int) -> str:
    return f"""
        TRY_CAST({_numeric_field_sql("period", header_offset)} AS INTEGER) AS period_id,
        {_text_field_sql("flowDesc", header_offset)} AS flow_desc,
        {_text_field_sql("partnerISO", header_offset)} AS partner_iso,
        {_text_field_sql("partnerDesc", header_offset)} AS partner_desc,
        {_text_field_sql("cmdCode", header_offset)} AS cmd_code,
        {_text_field_sql("cmdDesc", header_offset)} AS cmd_desc,
        {_numeric_field_sql("qty", header_offset)} AS qty,
        {_numeric_field_sql("primaryValue", header_offset)} AS primary_value
    """


IS_COMPLETE_LINE = """(
    month_id IS NOT NULL AND trade_flow_name IS NOT NULL AND country_id IS NOT NULL
    AND country_name IS NOT NULL AND product_id IS NOT NULL
)"""

HAS_EXTRACT_KEYS = """(
    period_id IS NOT NULL AND flow_desc IS NOT NULL AND partner_iso IS NOT NULL
    AND cmd_code IS NOT NULL
)"""

PREPARED_TRADE = prepare_trade_sql("customs_lines")

EXPORTED_TABLES = f"""
    SELECT regexp_replace(reporter, '[^A-Za-z0-9-]', '_', 'g') || '_' || month_id // 100
               AS table_name,
           count(*) AS n_rows, count(DISTINCT nullif(country_id, '')) AS n_partners,
           min(nb_product) AS min_nb_product, max(nb_product) AS max_nb_product
    FROM ({PREPARED_TRADE}) GROUP BY ALL
"""

_IS_MONTHLY = (
    r"regexp_full_match(file_name, '[A-Z]{3}_[MX]_(2021|2022|2025).*_HS4\.csv')"
)
_IS_COMBINED = r"regexp_full_match(file_name, '[A-Z]{3}_combined.*\.csv')"

_SPLIT_LINES = """
    unmarked AS (
        SELECT file_name, line_no,
               CASE WHEN line_no = 1 THEN regexp_replace(hex(raw_line), '^EFBBBF', '')
                    ELSE hex(raw_line) END AS digits,
               bool_and(try(decode(raw_line)) IS NOT NULL) OVER (PARTITION BY file_name) AS is_utf8
        FROM extract_lines
    ), decoded AS (
        SELECT file_name, line_no, is_utf8, rtrim(
            CASE WHEN is_utf8 THEN try(decode(unhex(digits)))
                 ELSE coalesce(array_to_string(
                     [chr(('0x' || pair)::INTEGER) FOR pair IN regexp_extract_all(digits, '..')], ''
                 ), '') END, chr(13)) AS line
        FROM unmarked
    ), split AS (
        SELECT *, [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
        FROM decoded
    ), files AS (
        SELECT file_name, bool_and(is_utf8) AS is_utf8,
               any_value(fields) FILTER (line_no = 1 AND line <> '') AS header,
               header IS NOT NULL
                   AND bool_and((length(line) - length(replace(line, '"', ''))) % 2 = 0) AS readable
        FROM split GROUP BY file_name
    ), data AS (
        SELECT file_name, line_no, line, fields FROM split WHERE line_no <> 1 AND line <> ''
    )
"""

MONTHLY_EXTRACT_ROWS = f"""
    WITH {_SPLIT_LINES}
    SELECT file_name, line_no, file_name[1:3] AS reporter, file_name[7:10]::INTEGER AS file_year,
           CASE file_name[5] WHEN 'M' THEN 'import' ELSE 'export' END AS flow, {_row_columns_sql(0)}
    FROM data JOIN files USING (file_name)
    WHERE {_IS_MONTHLY} AND readable AND qty >= 0
"""

COMBINED_EXTRACT_ROWS = f"""
    WITH {_SPLIT_LINES}
    SELECT file_name, line_no, file_name[1:3] AS reporter,
           TRY_CAST({_numeric_field_sql("refYear", 1)} AS INTEGER) AS ref_year,
           lower({_text_field_sql("flowDesc", 1)}) AS flow, {_row_columns_sql(1)}
    FROM data JOIN files USING (file_name)
    WHERE {_IS_COMBINED} AND readable AND ref_year IS NOT NULL AND flow IS NOT NULL
      AND (qty > 200 OR NOT list_contains(header[2:], 'qty'))
"""

FILE_AUDIT = f"""
    WITH {_SPLIT_LINES}
    SELECT file_name, CASE WHEN is_utf8 THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
           count(line_no) AS data_lines, readable,
           CASE WHEN readable THEN len(header)::INTEGER END AS header_fields,
           CASE WHEN readable THEN list_contains(header, 'qty') END AS has_qty,
           CASE WHEN readable THEN greatest(arg_min(len(fields), line_no) - len(header), 0)::INTEGER
                END AS surplus_fields,
           CASE WHEN readable THEN count(*) FILTER (len(fields) <> len(header)) END AS ragged_lines,
           CASE WHEN NOT ({_IS_MONTHLY} OR {_IS_COMBINED}) THEN 'ignored'
                WHEN readable AND {_IS_MONTHLY} AND list_contains(header, 'qty') THEN 'admitted'
                WHEN readable AND {_IS_COMBINED}
                     AND list_has_all(header[2:], ['refYear', 'flowDesc']) THEN 'admitted'
                ELSE 'skipped' END AS status
    FROM files LEFT JOIN data USING (file_name)
    GROUP BY file_name, is_utf8, readable, header
"""

LOST_EXTRACT_LINES = f"""
    WITH {_SPLIT_LINES}, typed AS (
        SELECT file_name, line_no, {_row_columns_sql(0)}, qty >= 0 AS has_quantity, true AS has_year
        FROM data JOIN files USING (file_name) WHERE {_IS_MONTHLY}
        UNION ALL
        SELECT file_name, line_no, {_row_columns_sql(1)},
               qty > 200 OR NOT list_contains(header[2:], 'qty'),
               TRY_CAST({_numeric_field_sql("refYear", 1)} AS INTEGER) IS NOT NULL
        FROM data JOIN files USING (file_name) WHERE {_IS_COMBINED}
    ), judged AS (
        SELECT *, CASE WHEN status <> 'admitted' THEN status || '_file'
                       WHEN has_quantity IS NOT TRUE THEN 'quantity'
                       WHEN NOT (has_year AND {HAS_EXTRACT_KEYS}) THEN 'missing_key' END AS fault
        FROM data JOIN ({FILE_AUDIT}) USING (file_name) LEFT JOIN typed USING (file_name, line_no)
    )
    SELECT file_name, line_no, coalesce(fault, 'few_products') AS reason, line AS line_text,
           CASE WHEN status = 'admitted' THEN primary_value END AS trade_value
    FROM judged
    QUALIFY fault IS NOT NULL OR count(DISTINCT {zero_pad_sql("cmd_code")})
        OVER (PARTITION BY fault, file_name[1:3], period_id, flow_desc, partner_iso) <= 200
"""


def normalize_extracts_sql(extract_relation: str) -> str:
    """Return SQL building the normalized table from a relation of extract rows."""
    return f"""
    SELECT reporter, period_id AS month_id, flow_desc AS trade_flow_name, partner_iso AS country_id,
           partner_desc AS country_name, {zero_pad_sql("cmd_code")} AS product_id_hs4,
           primary_value AS trade_value, qty AS quantity,
           count(DISTINCT {zero_pad_sql("cmd_code")})
               OVER (PARTITION BY reporter, period_id, flow_desc, partner_iso) AS nb_product,
           cmd_desc AS product_name_hs4
    FROM {extract_relation} WHERE {HAS_EXTRACT_KEYS}
    QUALIFY nb_product > 200
    """


NORMALIZED_EXTRACTS = normalize_extracts_sql(
    "(SELECT * FROM extract_rows WHERE qty >= 0)"
)


def harmonize_feeds_sql(customs_relation: str, extract_relation: str) -> str:
    """Return SQL combining customs lines and extract rows into one table, deduplicated by key."""
    return f"""
    WITH offers AS (
        SELECT reporter, month_id, {singularize_flow_sql("trade_flow_name")} AS trade_flow_name,
               upper(country_id) AS country_id, {zero_pad_sql("left(product_id, 4)")} AS product_id_hs4,
               'customs' AS feed, coalesce(sum(trade_value), 0) AS trade_value,
               NULL::TIMESTAMP AS landed_at
        FROM {customs_relation} GROUP BY 1, 2, 3, 4, 5
        UNION ALL
        SELECT reporter, period_id, {singularize_flow_sql("flow_desc")}, upper(partner_iso),
               {zero_pad_sql("cmd_code")}, 'extract', primary_value, landed_at
        FROM {extract_relation} WHERE qty >= 0
    )
    SELECT * EXCLUDE (landed_at) FROM offers
    WHERE month_id IS NOT NULL AND trade_flow_name IS NOT NULL
      AND country_id NOT IN ('W00', 'S19') AND product_id_hs4 <> 'TOTAL'
    QUALIFY row_number() OVER (
        PARTITION BY reporter, month_id, trade_flow_name, country_id, product_id_hs4
        ORDER BY feed, landed_at DESC, trade_value DESC NULLS LAST) = 1
    """


HARMONIZED_FEEDS = harmonize_feeds_sql("customs_lines", "extract_rows")

CURRENT_EXTRACT_FIGURES = f"""
    SELECT reporter, period_id AS month_id, flow_desc AS trade_flow_name,
           upper(partner_iso) AS country_id, {zero_pad_sql("cmd_code")} AS product_id_hs4,
           primary_value AS trade_value, qty AS quantity, landed_at::DATE AS landed_on
    FROM extract_rows WHERE qty >= 0 AND {HAS_EXTRACT_KEYS}
    QUALIFY row_number() OVER (
        PARTITION BY reporter, period_id, flow_desc, country_id, product_id_hs4
        ORDER BY landed_at DESC, primary_value DESC NULLS LAST, qty DESC) = 1
"""

LATE_LINE_CHANGES = f"""
    SELECT reporter, month_id, trade_flow_name, country_id, country_name, product_id_hs4,
           CASE WHEN earlier.nb_product IS NULL THEN 'insert' ELSE 'update' END AS change_type,
           earlier.trade_value AS old_value, later.trade_value AS new_value,
           earlier.nb_product AS old_nb_product, later.nb_product AS new_nb_product
    FROM ({PREPARED_TRADE}) later
    LEFT JOIN ({prepare_trade_sql("(FROM customs_lines WHERE landed_at < '2025-03-01')")}) earlier
        USING (reporter, month_id, trade_flow_name, country_id, country_name, product_id_hs4)
    WHERE earlier.nb_product IS DISTINCT FROM later.nb_product
       OR abs(earlier.trade_value - later.trade_value) > 0.001
"""
