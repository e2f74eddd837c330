"""Reference SQL (DuckDB) for the Silver layer, used to test the Spark jobs.

``SILVER_CTE`` renders ``bronze_to_silver`` and ``silver_view`` over the raw
``reviews`` and ``product_meta`` tables as common table expressions named
``silver`` and ``sv``; the mart queries build on it.
"""

# White space for edge trimming, as in the Spark rules.
_WS = "[ \\t\\n\\r\\f\\v]"


def verified_flag_sql(c: str) -> str:
    """DuckDB 0/1 verified flag of a free-form string column."""
    return (
        f"CASE WHEN lower(trim({c})) IN ('true', 't', 'yes', 'y', '1') "
        f"OR (regexp_full_match(trim({c}), '[+-]?[0-9]+') AND NOT regexp_full_match(trim({c}), '[+-]?0+')) "
        f"THEN 1 ELSE 0 END"
    )

SILVER_CTE = f"""
WITH r AS (
    SELECT DISTINCT parent_asin, asin, user_id, rating, overall, title, "text", images,
           helpful_vote, helpful_votes, total_votes, verified_purchase, "timestamp"
    FROM reviews
),
m_ranked AS (
    SELECT parent_asin, title, main_category, price, details, rating_number, rating_count,
           row_number() OVER (
               PARTITION BY parent_asin
               ORDER BY rating_number IS NOT NULL DESC, rating_number DESC,
                        rating_count IS NOT NULL DESC, rating_count DESC,
                        price IS NOT NULL DESC, price DESC,
                        title IS NOT NULL DESC, title DESC,
                        main_category IS NOT NULL DESC, main_category DESC,
                        store IS NOT NULL DESC, store DESC,
                        details IS NOT NULL DESC, details DESC,
                        average_rating IS NOT NULL DESC, average_rating DESC
           ) AS rn
    FROM product_meta
),
m AS (SELECT * FROM m_ranked WHERE rn = 1),
joined AS (
    SELECT r.*, m.title AS product_title, m.main_category, m.price AS raw_price, m.details AS product_details,
           m.rating_number, m.rating_count,
           CASE WHEN r."timestamp" IS NOT NULL THEN epoch_ms(r."timestamp") END AS ts,
           regexp_replace(m.price, '^{_WS}+|{_WS}+$', '', 'g') AS price_text
    FROM r LEFT JOIN m ON r.parent_asin = m.parent_asin
),
silver AS (
    SELECT CAST(year(ts) AS INTEGER) AS review_year,
           ts AS event_ts,
           CASE WHEN NOT isnan(rating) AND rating BETWEEN 1 AND 5 THEN rating END AS rating,
           CASE WHEN NOT isnan(overall) AND overall BETWEEN 1 AND 5 THEN overall END AS overall,
           CASE WHEN regexp_full_match(price_text, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(price_text AS DOUBLE) END AS product_price,
           helpful_vote, helpful_votes, rating_number, rating_count, verified_purchase,
           parent_asin, product_title, main_category, product_details, title, "text",
           user_id, asin, total_votes, "timestamp"
    FROM joined
),
sv AS (
    SELECT review_year, event_ts,
           coalesce(rating, overall) AS rating,
           product_price,
           coalesce(helpful_vote, helpful_votes) AS helpful_vote,
           coalesce(rating_number, rating_count) AS rating_number,
           verified_purchase,
           {verified_flag_sql("verified_purchase")} AS verified_flag,
           parent_asin, product_title, main_category, product_details, title, "text"
    FROM silver
)
"""

BRONZE_TO_SILVER_SQL = SILVER_CTE + "SELECT * FROM silver"

SILVER_VIEW_SQL = SILVER_CTE + "SELECT * FROM sv"


def review_id_sql() -> str:
    """DuckDB review id: SHA-256 of reviewer, product, epoch and text joined by
    U+001F, NULL as empty."""
    return (
        "sha256(concat_ws(chr(31), coalesce(user_id, ''), coalesce(parent_asin, ''), "
        "coalesce(CAST(\"timestamp\" AS VARCHAR), ''), coalesce(\"text\", '')))"
    )


def clean_rating_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) AND {c} BETWEEN 1 AND 5 THEN {c} END"


def price_sql(c: str) -> str:
    """DuckDB plain-decimal price after edge white-space trimming."""
    t = f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN CAST({t} AS DOUBLE) END"


# The metadata row kept per key, in the same preference order as the Spark
# job: largest rating count first, then the larger value of each column,
# known values before unknown ones.
META_PREFERENCE_ORDER = """rating_number IS NOT NULL DESC, rating_number DESC,
                        rating_count IS NOT NULL DESC, rating_count DESC,
                        price IS NOT NULL DESC, price DESC,
                        title IS NOT NULL DESC, title DESC,
                        main_category IS NOT NULL DESC, main_category DESC,
                        store IS NOT NULL DESC, store DESC,
                        details IS NOT NULL DESC, details DESC,
                        average_rating IS NOT NULL DESC, average_rating DESC"""

PRODUCTS_CTE = f"""
products AS (
    SELECT * FROM (
        SELECT *, count(*) OVER (PARTITION BY parent_asin) AS meta_rows,
               row_number() OVER (PARTITION BY parent_asin ORDER BY {META_PREFERENCE_ORDER}) AS rn
        FROM product_meta
    ) WHERE rn = 1
)
"""


def brand_expr(doc: str, key: str) -> str:
    """DuckDB text of a string or number at ``key`` of a JSON object; the JSON
    functions only ever see valid documents."""
    valid = f"(CASE WHEN json_valid({doc}) THEN {doc} END)"
    return (
        f"CASE WHEN json_type({valid}) = 'OBJECT' "
        f"AND json_type({valid}, '$.{key}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'INTEGER') "
        f"THEN json_extract_string({valid}, '$.{key}') END"
    )
