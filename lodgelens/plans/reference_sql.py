"""Shared fragments of the reference SQL, in DuckDB's dialect, over the raw tables.

Each plan module defines, beside its DataFrame code, a ``<QUERY>_SQL`` constant
that states what the query returns, built from these common table
expressions. The statements are written independently of the DataFrame code
(sentiment, for example, goes through unnested tokens and ``lag`` rather than
array expressions). The tests run them in DuckDB over the same Parquet tables,
registered as views named ``listings``, ``calendar_days``, ``guest_reviews``
and ``sentiment_words``, and compare the results.
"""

# Cleaned listings: required columns present, flag/price/rate parsed, commas stripped.
CLEAN_LISTINGS_CTE = """
clean_listings AS (
  SELECT id, replace(name, ',', '') AS name, replace(space, ',', '') AS space, host_id,
         replace(host_response_time, ',', '') AS host_response_time,
         TRY_CAST(trunc(TRY_CAST(replace(host_response_rate, '%', '') AS DOUBLE)) AS INTEGER)
           AS host_response_rate,
         coalesce(host_is_superhost = 't', false) AS host_is_superhost,
         replace(street, ',', '') AS street, replace(neighbourhood, ',', '') AS neighbourhood,
         replace(property_type, ',', '') AS property_type, replace(room_type, ',', '') AS room_type,
         accommodates, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price,
         review_scores_rating, last_scraped
  FROM listings WHERE space IS NOT NULL AND property_type IS NOT NULL)"""

# Polarity per distinct text via positioned tokens and look-behind with lag.
SENTIMENT_CTE = """
texts AS (SELECT DISTINCT comments AS t FROM guest_reviews WHERE comments IS NOT NULL),
toks AS (
  SELECT t, unnest(regexp_extract_all(lower(t), '[a-z'']+')) AS tok,
         generate_subscripts(regexp_extract_all(lower(t), '[a-z'']+'), 1) AS pos
  FROM texts),
looked AS (
  SELECT toks.t, toks.pos, toks.tok, w.kind, w.weight FROM toks
  LEFT JOIN sentiment_words w ON w.word = toks.tok),
nb AS (
  SELECT *, lag(kind, 1) OVER win AS k1, lag(weight, 1) OVER win AS w1, lag(tok, 1) OVER win AS t1,
         lag(kind, 2) OVER win AS k2, lag(tok, 2) OVER win AS t2
  FROM looked WINDOW win AS (PARTITION BY t ORDER BY pos)),
contrib AS (
  SELECT t, kind = 'polarity' AS hit,
         CASE WHEN kind = 'polarity' THEN CAST(weight AS BIGINT)
              * (CASE WHEN k1 = 'intensifier' THEN w1 ELSE 10 END)
              * (CASE WHEN coalesce(CASE WHEN k1 = 'intensifier' THEN k2 ELSE k1 END = 'negator', false)
                        OR coalesce(ends_with(CASE WHEN k1 = 'intensifier' THEN t2 ELSE t1 END, 'n''t'), false)
                      THEN -5 ELSE 10 END) END AS c
  FROM nb),
per_text AS (
  SELECT t, sum(coalesce(c, 0)) AS s, count(*) FILTER (WHERE hit) AS h FROM contrib GROUP BY t),
polarity AS (
  SELECT texts.t,
         CASE WHEN coalesce(h, 0) = 0 THEN 0.0
              ELSE greatest(-1.0, least(1.0, CAST(s AS DOUBLE) / (h * 10000.0))) END AS polarity
  FROM texts LEFT JOIN per_text USING (t)),
labelled AS (
  SELECT r.*, p.polarity,
         CASE WHEN p.polarity > 0 THEN 'positive' WHEN p.polarity = 0 THEN 'neutral'
              WHEN p.polarity < 0 THEN 'negative' END AS label
  FROM guest_reviews r LEFT JOIN polarity p ON p.t = r.comments)"""

REVIEW_RATE_CTE = """
rates AS (
  SELECT listing_id, count(*) FILTER (WHERE label = 'positive') / count(*) AS review_rate
  FROM labelled GROUP BY listing_id)"""

REVIEW_RATE_REFERENCE_CTE = """
rates AS (
  SELECT listing_id, count(comments) / count(*) AS review_rate
  FROM guest_reviews GROUP BY listing_id)"""

BOOKED_CTE = """
booked AS (
  SELECT listing_id,
         CAST(count(*) FILTER (WHERE available IS DISTINCT FROM 't') AS BIGINT) AS booked_days
  FROM calendar_days GROUP BY listing_id),
booked_bounds AS (SELECT min(booked_days) AS lo, max(booked_days) AS hi FROM booked),
bookings AS (
  SELECT listing_id, CASE WHEN hi = lo THEN 0.5 ELSE (booked_days - lo) / (hi - lo) END AS booking_score
  FROM booked, booked_bounds)"""

PRICES_CTE = """
price_bounds AS (SELECT min(price) AS lo, max(price) AS hi FROM clean_listings),
prices AS (
  SELECT id, name, street, property_type, price,
         CASE WHEN price IS NULL THEN NULL WHEN hi = lo THEN 0.5
              ELSE (price - lo) / (hi - lo) END AS lux_price
  FROM clean_listings, price_bounds),
priced AS (SELECT *, 1.0::DOUBLE - lux_price AS bud_price FROM prices)"""

FEATURES_CTE = """
features AS (
  SELECT p.id, p.name, p.street, p.property_type, p.price, p.lux_price, p.bud_price,
         r.review_rate, b.booking_score
  FROM priced p JOIN rates r ON r.listing_id = p.id JOIN bookings b ON b.listing_id = p.id)"""

RESPONSE_CTE = """
responses AS (
  SELECT id, CAST(CASE host_response_time WHEN 'within an hour' THEN 4 WHEN 'within a few hours' THEN 3
                  WHEN 'within a day' THEN 2 WHEN 'a few days or more' THEN 1 ELSE 0 END
                  * host_response_rate AS INTEGER) AS response_score
  FROM clean_listings)"""

PAIRS_CTE = """
pairs AS (
  SELECT s.id, s.response_score, r.review_rate FROM responses s JOIN rates r ON r.listing_id = s.id)"""

TURNOVER_CTE = """
turnover AS (
  SELECT l.id, CAST(l.price AS BIGINT) * b.booked_days AS total_turnover, s.response_score
  FROM clean_listings l JOIN booked b ON b.listing_id = l.id JOIN responses s ON s.id = l.id
  WHERE l.id IN (SELECT listing_id FROM guest_reviews))"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


def correlation_sql(x: str, y: str, source: str) -> str:
    return f"""SELECT CASE WHEN count(*) < 2 OR var_pop({x}) = 0 OR var_pop({y}) = 0 THEN NULL
            ELSE greatest(-1.0, least(1.0, corr({x}, {y}))) END AS correlation
FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL"""


def density_sql(x: str, y: str, source: str, bins: int = 20) -> str:
    return f"""SELECT CAST(CASE WHEN xhi = xlo THEN 0 ELSE least(floor(({x} - xlo) * {bins} / (xhi - xlo)), {bins - 1}) END AS INTEGER) AS x_bin,
       CAST(CASE WHEN yhi = ylo THEN 0 ELSE least(floor(({y} - ylo) * {bins} / (yhi - ylo)), {bins - 1}) END AS INTEGER) AS y_bin,
       count(*) AS n
FROM (SELECT * FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL) d,
     (SELECT min({x}) AS xlo, max({x}) AS xhi, min({y}) AS ylo, max({y}) AS yhi
      FROM {source} WHERE {x} IS NOT NULL AND {y} IS NOT NULL) b
GROUP BY 1, 2"""
