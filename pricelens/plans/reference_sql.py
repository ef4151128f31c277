"""Reference SQL (DuckDB dialect) stating what the batch price jobs return.

Tests run these over the same tables, registered as views under their names,
and compare with the Spark jobs.  They restate each rule independently of the
Spark code: decoding by JSON type, cleaning, windows by ``time_bucket``.
"""

# Decoding and cleaning of price messages, shared by the statements below.
DECODED_CTE = r"""
raw AS (
  SELECT msg_key, topic_partition, msg_offset, publish_time::TIMESTAMP AS publish_time, value,
         CASE WHEN value IS NULL THEN 'null'
              WHEN regexp_matches(value, '^\s*$') THEN 'empty'
              WHEN NOT json_valid(value) THEN 'malformed'
              WHEN json_type(value) <> 'OBJECT' THEN 'malformed' END AS pre_reason
  FROM price_messages
),
typed AS (
  SELECT *,
    CASE WHEN pre_reason IS NULL THEN json_type(value, '$.timestamp') END AS t_ts,
    CASE WHEN pre_reason IS NULL THEN json_type(value, '$.product_id') END AS t_pid,
    CASE WHEN pre_reason IS NULL THEN json_type(value, '$.competitor_id') END AS t_cid,
    CASE WHEN pre_reason IS NULL THEN json_type(value, '$.platform') END AS t_pl,
    CASE WHEN pre_reason IS NULL THEN json_type(value, '$.competitor_price') END AS t_pr
  FROM raw
),
classified AS (
  SELECT *,
    coalesce(pre_reason,
      CASE WHEN coalesce(t_ts, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT')
             OR coalesce(t_pr, 'NULL') NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE')
             OR coalesce(t_pid, 'NULL') NOT IN ('NULL', 'VARCHAR')
             OR coalesce(t_cid, 'NULL') NOT IN ('NULL', 'VARCHAR')
             OR coalesce(t_pl, 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'type' END) AS reason
  FROM typed
),
decoded AS (
  SELECT topic_partition, msg_offset, msg_key, publish_time,
         CAST(json_extract(value, '$.timestamp') AS BIGINT) AS ts_seconds,
         json_extract_string(value, '$.product_id') AS product_id,
         json_extract_string(value, '$.competitor_id') AS competitor_id,
         json_extract_string(value, '$.platform') AS platform,
         CAST(json_extract(value, '$.competitor_price') AS DOUBLE) AS competitor_price
  FROM classified WHERE reason IS NULL
),
rounded AS (
  SELECT *, TRY_CAST(round(TRY_CAST(CAST(competitor_price AS VARCHAR) AS DECIMAL(38,25)), 2)
                     AS DECIMAL(10, 2)) AS price_r
  FROM decoded
),
valid AS (
  SELECT * FROM rounded
  WHERE competitor_price IS NOT NULL AND NOT isnan(competitor_price) AND competitor_price > 0
    AND price_r IS NOT NULL AND product_id IS NOT NULL AND platform IS NOT NULL
),
clean AS (
  SELECT topic_partition, msg_offset, publish_time,
         CAST(to_timestamp(ts_seconds) AS TIMESTAMP) AS event_timestamp,
         upper(product_id) AS product_code,
         price_r AS price,
         CASE WHEN lower(platform) LIKE '%amazon%' THEN 'AMAZON'
              WHEN lower(platform) LIKE '%ebay%' THEN 'EBAY'
              ELSE replace(upper(trim(platform, ' ')), 'ẞ', 'SS') END AS platform_name,
         competitor_price > 100 AS is_premium_price,
         competitor_id
  FROM valid
)
"""

PRICE_MESSAGE_DECODE = "WITH " + DECODED_CTE + "SELECT * FROM decoded"

BAD_PRICE_MESSAGES = "WITH " + DECODED_CTE + """
SELECT topic_partition, msg_offset, msg_key, value, reason FROM classified WHERE reason IS NOT NULL
"""

VALID_PRICES = "WITH " + DECODED_CTE + """
SELECT topic_partition, msg_offset, ts_seconds, product_id, competitor_id, platform, competitor_price
FROM valid
"""

PREMIUM_PRICES = "WITH " + DECODED_CTE + """
SELECT topic_partition, msg_offset, competitor_price, price_r AS price,
       competitor_price > 100 AS is_premium_price
FROM valid
"""

CLEAN_PRICES = "WITH " + DECODED_CTE + """
SELECT topic_partition, msg_offset, event_timestamp, product_code, price, platform_name,
       is_premium_price, competitor_id
FROM clean
"""

NORMALIZED_PLATFORMS = "WITH " + DECODED_CTE + """
SELECT platform,
       CASE WHEN lower(platform) LIKE '%amazon%' THEN 'AMAZON'
            WHEN lower(platform) LIKE '%ebay%' THEN 'EBAY'
            ELSE replace(upper(trim(platform, ' ')), 'ẞ', 'SS') END AS platform_name,
       count(*) AS n_messages
FROM valid GROUP BY platform
"""


def _window_stats(keys: str, width: str) -> str:
    return "WITH " + DECODED_CTE + f"""
SELECT {keys},
       time_bucket(INTERVAL '{width}', event_timestamp) AS window_start,
       time_bucket(INTERVAL '{width}', event_timestamp) + INTERVAL '{width}' AS window_end,
       CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
       CAST(min(price) AS DOUBLE) AS min_price,
       CAST(max(price) AS DOUBLE) AS max_price,
       CAST(count(*) AS BIGINT) AS update_count,
       CAST(max(price) - min(price) AS DOUBLE) AS price_range,
       CAST(count_if(is_premium_price) AS BIGINT) AS premium_count
FROM clean WHERE event_timestamp IS NOT NULL
GROUP BY {keys}, window_start
"""


HOURLY_PRICE_STATS = _window_stats("product_code, platform_name", "1 hour")
DAILY_PRICE_STATS = _window_stats("product_code, platform_name", "1 day")
HOURLY_STATS_BY_COMPETITOR = _window_stats("product_code, competitor_id", "1 hour")

LATEST_PRICES = "WITH " + DECODED_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_code, platform_name
     ORDER BY event_timestamp DESC, publish_time DESC, topic_partition DESC, msg_offset DESC) AS rn
  FROM clean WHERE event_timestamp IS NOT NULL)
SELECT product_code AS product_id, platform_name AS platform, CAST(price AS DOUBLE) AS price,
       event_timestamp
FROM ranked WHERE rn = 1
"""

PRICE_MESSAGE_DEDUP = "WITH " + DECODED_CTE + """
, ranked AS (
  SELECT *, row_number() OVER (
     PARTITION BY ts_seconds, product_id, competitor_id, platform, competitor_price
     ORDER BY publish_time, topic_partition, msg_offset) AS rn
  FROM decoded)
SELECT topic_partition, msg_offset, msg_key, publish_time, ts_seconds, product_id, competitor_id,
       platform, competitor_price
FROM ranked WHERE rn = 1
"""

PRICE_OUTLIERS = "WITH " + DECODED_CTE + """
, timed AS (SELECT *, CAST(event_timestamp AS DATE) AS day FROM clean WHERE event_timestamp IS NOT NULL),
ranked AS (
  SELECT product_code, day, price,
         row_number() OVER (PARTITION BY product_code, day ORDER BY price) AS rn,
         count(*) OVER (PARTITION BY product_code, day) AS n
  FROM timed),
med AS (SELECT product_code, day, price AS day_median FROM ranked WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT t.topic_partition, t.msg_offset, t.product_code, t.platform_name, t.price, m.day_median,
       CAST(t.price AS DOUBLE) / CAST(m.day_median AS DOUBLE) AS ratio
FROM timed t JOIN med m USING (product_code, day)
WHERE t.price < m.day_median / 2 OR t.price > m.day_median * 2
"""

PREMIUM_SHARE_DAILY = "WITH " + DECODED_CTE + """
SELECT platform_name, CAST(event_timestamp AS DATE) AS day, count(*) AS n_rows,
       CAST(count_if(is_premium_price) AS BIGINT) AS n_premium,
       CAST(count_if(is_premium_price) AS DOUBLE) / count(*) AS premium_share
FROM clean WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

PRICE_VOLATILITY = "WITH " + DECODED_CTE + """
SELECT product_code, platform_name, CAST(event_timestamp AS DATE) AS day, count(*) AS n_rows,
       avg(CAST(price AS DOUBLE)) AS mean_price, stddev_samp(CAST(price AS DOUBLE)) AS stddev_price,
       stddev_samp(CAST(price AS DOUBLE)) / avg(CAST(price AS DOUBLE)) AS cv
FROM clean WHERE event_timestamp IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

EXACT_PRICE_QUANTILES = "WITH " + DECODED_CTE + """
SELECT product_code, CAST(event_timestamp AS DATE) AS day, count(*) AS n_rows,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS q25,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS q75
FROM clean WHERE event_timestamp IS NOT NULL GROUP BY ALL
"""

FEED_QUALITY_DAILY = "WITH " + DECODED_CTE + """
, kept AS (
  SELECT publish_time FROM (
    SELECT *, row_number() OVER (
       PARTITION BY ts_seconds, product_id, competitor_id, platform, competitor_price
       ORDER BY publish_time, topic_partition, msg_offset) AS rn FROM decoded) WHERE rn = 1),
d AS (SELECT CAST(publish_time AS DATE) AS publish_date, count(*) AS n FROM decoded GROUP BY 1),
k AS (SELECT CAST(publish_time AS DATE) AS publish_date, count(*) AS n FROM kept GROUP BY 1),
c AS (SELECT CAST(publish_time AS DATE) AS publish_date, count(*) AS n,
             count_if(event_timestamp IS NULL) AS n_null_time,
             count_if(publish_time > event_timestamp + INTERVAL 1 HOUR) AS n_late
      FROM clean GROUP BY 1),
b AS (SELECT CAST(publish_time AS DATE) AS publish_date, count(*) AS n_messages,
             count_if(reason IS NOT NULL) AS n_bad FROM classified GROUP BY 1)
SELECT b.publish_date, b.n_messages, CAST(b.n_bad AS BIGINT) AS n_bad,
       coalesce(d.n, 0) - coalesce(c.n, 0) AS n_rejected, coalesce(c.n, 0) AS n_clean,
       coalesce(d.n, 0) - coalesce(k.n, 0) AS n_repeats,
       CAST(coalesce(c.n_null_time, 0) AS BIGINT) AS n_null_time,
       CAST(coalesce(c.n_late, 0) AS BIGINT) AS n_late_arrivals
FROM b LEFT JOIN d USING (publish_date) LEFT JOIN k USING (publish_date) LEFT JOIN c USING (publish_date)
"""

BY_QUERY = {
    "price_message_decode": PRICE_MESSAGE_DECODE,
    "bad_price_messages": BAD_PRICE_MESSAGES,
    "valid_prices": VALID_PRICES,
    "premium_prices": PREMIUM_PRICES,
    "clean_prices": CLEAN_PRICES,
    "normalized_platforms": NORMALIZED_PLATFORMS,
    "hourly_price_stats": HOURLY_PRICE_STATS,
    "daily_price_stats": DAILY_PRICE_STATS,
    "hourly_stats_by_competitor": HOURLY_STATS_BY_COMPETITOR,
    "latest_prices": LATEST_PRICES,
    "price_message_dedup": PRICE_MESSAGE_DEDUP,
    "price_outliers": PRICE_OUTLIERS,
    "premium_share_daily": PREMIUM_SHARE_DAILY,
    "price_volatility": PRICE_VOLATILITY,
    "exact_price_quantiles": EXACT_PRICE_QUANTILES,
    "feed_quality_daily": FEED_QUALITY_DAILY,
}

# Stored-history and behaviour jobs.
RECENT_PRICES = """
WITH top AS (
  SELECT id, product_id, competitor_id, price, created_at FROM price_history
  ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 1000)
SELECT t.id, t.product_id, t.competitor_id, c.competitor_name AS platform, t.price, t.created_at
FROM top t LEFT JOIN competitors c USING (competitor_id)
"""

COMPETITOR_COMPARISON = """
WITH top AS (
  SELECT id, competitor_id, price FROM price_history
  ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 1000)
SELECT competitor_id, CAST(sum(price) AS DOUBLE) / count(price) AS mean_price,
       min(price) AS min_price, max(price) AS max_price, count(*) AS n_rows
FROM top GROUP BY competitor_id
"""

ORPHAN_PRICES = """
SELECT h.id, h.product_id, h.competitor_id,
       h.product_id IN (SELECT product_id FROM product_catalog) IS TRUE AS has_product,
       h.competitor_id IN (SELECT competitor_id FROM competitors) IS TRUE AS has_competitor,
       NOT (h.product_id IN (SELECT product_id FROM product_catalog) IS TRUE
            AND h.competitor_id IN (SELECT competitor_id FROM competitors) IS TRUE) AS orphan
FROM price_history h
"""

HISTORY_LOOKUP = """
SELECT * FROM price_history
WHERE product_id = 'P00042' AND created_at >= TIMESTAMP '2025-03-10 00:00:00'
  AND created_at < TIMESTAMP '2025-03-11 00:00:00'
"""

CATALOG_CONFLICTS = """
WITH v AS (SELECT product_id, product_name, category, base_price, stock, count(*) AS n
           FROM product_catalog GROUP BY ALL)
SELECT product_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY product_id HAVING count(*) >= 2
"""

SHOPPER_EVENT_DEDUP = """
SELECT timestamp, user_id, product_id, event_type, device, location, count(*) AS n_copies
FROM shopper_events GROUP BY ALL
"""

BY_QUERY.update({
    "recent_prices": RECENT_PRICES,
    "competitor_comparison": COMPETITOR_COMPARISON,
    "orphan_prices": ORPHAN_PRICES,
    "history_lookup": HISTORY_LOOKUP,
    "catalog_conflicts": CATALOG_CONFLICTS,
    "shopper_event_dedup": SHOPPER_EVENT_DEDUP,
})
