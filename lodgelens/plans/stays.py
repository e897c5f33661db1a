"""Stays: those that guests booked, and the cheapest that they still can."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgelens.functions.parsing import parse_money
from lodgelens.plans.calendar import CALENDAR_LATEST_CTE
from lodgelens.plans.reference_sql import CLEAN_LISTINGS_CTE, with_ctes


def reconstructed_bookings(calendar: DataFrame) -> DataFrame:
    """Bookings as they show between two successive scrapes of raw calendar rows.

    A night that was free in one scrape and not in the next was taken between them;
    consecutive such nights of a listing are one booking. ``asked_price`` adds up what the
    free nights were offered at. Both windows split a busy listing, by night and by scrape.
    """
    scrapes = Window.partitionBy("listing_id", "date").orderBy("scraped_at")
    taken = (calendar.distinct()
             .withColumns({"booked_by": F.lead("scraped_at").over(scrapes), "then": F.lead("available").over(scrapes)})
             .where((F.col("available") == "t") & F.col("booked_by").isNotNull() & ~F.col("then").eqNullSafe(F.lit("t"))))
    series = Window.partitionBy("listing_id", "scraped_at", "booked_by").orderBy("date")
    runs = taken.withColumns({"run": F.date_sub("date", F.row_number().over(series)), "asked": parse_money("price")})
    return runs.groupBy("listing_id", F.col("scraped_at").alias("free_at"), "booked_by", "run").agg(
        F.min("date").alias("first_night"), F.max("date").alias("last_night"), F.count(F.lit(1)).alias("nights"),
        F.sum("asked").alias("asked_price"),
    ).select("listing_id", "first_night", "last_night", "nights", "free_at", "booked_by", "asked_price")


def cheapest_free_week(listings: DataFrame, latest: DataFrame) -> DataFrame:
    """The cheapest seven free nights in a row on each street, by month of check-in.

    ``listings`` are cleaned and ``latest`` is the current calendar. Each listing's stays are
    folded to one row a month before they meet the streets.
    """
    nights = latest.where("available AND price IS NOT NULL")
    week = Window.partitionBy("listing_id").orderBy("date")
    stays = nights.select("listing_id", "date", F.lead("date", 6).over(week).alias("last"),
                          F.sum("price").over(week.rowsBetween(0, 6)).alias("total")).where("last = date_add(date, 6)")
    months = stays.groupBy("listing_id", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("stays"), F.min(F.struct("total", F.col("date").alias("check_in"))).alias("best"))
    streets = listings.where("street IS NOT NULL").select(F.col("id").alias("listing_id"), "street")
    found = months.join(streets, "listing_id").groupBy("street", "month").agg(
        F.sum("stays").alias("stays"), F.min(F.struct("best.total", "best.check_in", F.col("listing_id").alias("id"))).alias("best"))
    return found.select("street", "month", "stays", "best.id", "best.check_in", F.col("best.total").alias("total_price"))


# Reference SQL (DuckDB) for the queries above.
RECONSTRUCTED_BOOKINGS_SQL = """WITH scrapes AS (
  SELECT *, lead(scraped_at) OVER w AS b, lead(available) OVER w AS then_available FROM (SELECT DISTINCT * FROM calendar_days)
  WINDOW w AS (PARTITION BY listing_id, date ORDER BY scraped_at)),
nights AS (SELECT listing_id, date, scraped_at AS a, b, TRY_CAST(regexp_replace(price, '[^0-9]', '', 'g') AS INTEGER) AS price
  FROM scrapes WHERE available = 't' AND b IS NOT NULL AND then_available IS DISTINCT FROM 't'),
starts AS (SELECT *, sum(CASE WHEN before = date - 1 THEN 0 ELSE 1 END) OVER (PARTITION BY listing_id, a, b ORDER BY date) AS run
  FROM (SELECT *, lag(date) OVER (PARTITION BY listing_id, a, b ORDER BY date) AS before FROM nights))
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*) AS nights, a AS free_at, b AS booked_by,
       CAST(sum(price) AS BIGINT) AS asked_price
FROM starts GROUP BY listing_id, a, b, run"""

CHEAPEST_FREE_WEEK_SQL = with_ctes(CLEAN_LISTINGS_CTE, CALENDAR_LATEST_CTE, """
free AS (SELECT l.listing_id, l.date, l.price, c.street FROM latest l JOIN clean_listings c ON c.id = l.listing_id
  WHERE l.available AND l.price IS NOT NULL AND c.street IS NOT NULL)""", """
weeks AS (SELECT a.listing_id, a.street, a.date, CAST(sum(b.price) AS BIGINT) AS total FROM free a JOIN free b
    ON b.listing_id = a.listing_id AND b.date BETWEEN a.date AND a.date + 6 GROUP BY ALL HAVING count(*) = 7)""", """
ordered AS (SELECT *, row_number() OVER w AS n, count(*) OVER (PARTITION BY street, date_trunc('month', date)) AS stays FROM weeks
  WINDOW w AS (PARTITION BY street, date_trunc('month', date) ORDER BY total, date, listing_id))""",
    body="""SELECT street, CAST(date_trunc('month', date) AS DATE) AS month, stays, listing_id AS id, date AS check_in, total AS total_price
FROM ordered WHERE n = 1""")
