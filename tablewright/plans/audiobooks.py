"""Parse and deduplicate a scraped audiobook catalogue into a typed table with one row per book."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from tablewright.functions import text
from tablewright.functions.columns import explode_rows
from tablewright.functions.dates import parse_short_date
from tablewright.functions.values import null_safe_not_equals
from tablewright.operators.cleaning import deduplicate_keep_last, screen
from tablewright.operators.ordering import sample_n, sort_rows
from tablewright.operators.profiling import (
    list_duplicates,
    profile_columns,
    summarize_duplicates,
)
from tablewright.operators.shaping import union_with_label
from tablewright.operators.statistics import histogram
from tablewright.scratch import materialize
from tablewright.sources.exports import write_outputs
from tablewright.sources.inputs import read_input
from tablewright.sources.schemas import AUDIOBOOKS

# Labels that the scraper copies from the shop's pages.
AUTHOR_LABEL = "Writtenby:"
NARRATOR_LABEL = "Narratedby:"
UNRATED = "Not rated yet"

DOLLARS_PER_RUPEE = 0.012

# Deduplication keys for raw and parsed listings.
RAW_BOOK_KEY = ["title", "author", "narrator", "duration", "price"]
BOOK_KEY = ["name", "author", "narrator", "time_mins", "price"]


def rejection_reason() -> Column:
    """Return the rejection reason for a listing with a non-null but unparseable date or price."""
    release_date = col("releasedate")
    price = col("price")
    bad_date = release_date.isNotNull() & parse_short_date(release_date).isNull()
    bad_price = price.isNotNull() & text.parse_price(price).isNull()
    return when(bad_date, "bad_date").when(bad_price, "bad_price")


def parse_listings(listings: DataFrame) -> DataFrame:
    """Strip labels from names and parse dates, prices (in dollars), ratings and durations."""
    return listings.select(
        "row_id",
        col("title").alias("name"),
        text.replace_text(col("author"), AUTHOR_LABEL).alias("author"),
        text.replace_text(col("narrator"), NARRATOR_LABEL).alias("narrator"),
        parse_short_date(col("releasedate")).alias("releasedate"),
        text.capitalize(col("book_language")).alias("language"),
        (text.parse_price(col("price")) * DOLLARS_PER_RUPEE).alias("price"),
        text.parse_stars(col("stars")).alias("rating_stars"),
        text.parse_rating_count(col("stars")).alias("n_ratings"),
        text.parse_minutes(col("duration")).alias("time_mins"),
    )


def get_latest_releases(listings: DataFrame) -> DataFrame:
    """Return the most recently released listing and the listing count for each book."""
    with_dates = listings.select("row_id", *RAW_BOOK_KEY, "releasedate").withColumn(
        "releasedate", parse_short_date(col("releasedate"))
    )
    latest = deduplicate_keep_last(
        with_dates, RAW_BOOK_KEY, ["releasedate", "row_id"], n_listings=count("*")
    )
    return latest.drop("duration", "price")


def find_duplicate_listings(listings: DataFrame) -> DataFrame:
    """Return all listings of books that are listed more than once, sorted by title."""
    projected = listings.select("row_id", *RAW_BOOK_KEY, "releasedate")
    return sort_rows(list_duplicates(projected, RAW_BOOK_KEY, "n_listings"), ["title"])


def sample_listings(listings: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """Sample ``n`` rows each from all listings, rated ones and those with minutes in the duration."""
    pool_filters = {
        "all": lit(True),
        "rated": null_safe_not_equals(col("stars"), UNRATED),
        "minutes": col("duration").contains("min"),
    }
    samples = {}
    for name, predicate in pool_filters.items():
        # Spark merges scalar subqueries over the same input, so all pool sizes come from one scan.
        pool_size = listings.agg(count_if(predicate)).scalar().alias("pool_size")
        sampled = sample_n(
            listings.filter(predicate), "row_id", n, seed=f"{seed}/{name}"
        )
        samples[name] = sampled.select("draw", pool_size, "row_id", "stars", "duration")
    return union_with_label(samples, "pool")


def get_language_variants(listings: DataFrame) -> DataFrame:
    """Return the distinct language values before and after capitalization."""
    language = col("book_language")
    stages = {"raw": language, "capitalized": text.capitalize(language)}
    variants = explode_rows(
        {"stage": stage, "language": value} for stage, value in stages.items()
    )
    return listings.select(language).distinct().select(variants).distinct()


def histograms(listings: DataFrame, bins: int = 100) -> DataFrame:
    """Compute histograms of rupee prices, rating counts and durations to help spot outliers."""
    measures = listings.select(
        text.parse_price(col("price")).alias("price"),
        text.parse_rating_count(col("stars")).alias("n_ratings"),
        text.parse_minutes(col("duration")).alias("time_mins"),
    )
    return histogram(measures, bins=bins).withColumnRenamed("column_name", "measure")


def run_clean(spark: SparkSession, listings_path: str, output_dir: str) -> DataFrame:
    """Parse the catalogue, keep each book's last listing and quarantine unparseable listings."""
    listings = read_input(spark, listings_path, AUDIOBOOKS, position="row_id")
    accepted, rejected = screen(listings, rejection_reason())
    deduplicated = deduplicate_keep_last(
        parse_listings(accepted), BOOK_KEY, ["row_id"], n_listings=count("*")
    )
    deduplicated = materialize(deduplicated)
    books = deduplicated.drop("n_listings")
    duplicate_summaries = {
        "before": summarize_duplicates(deduplicated, col("n_listings")),
        "after": summarize_duplicates(deduplicated, lit(1)),
    }
    outputs = {
        "audiobooks_clean.csv": books,
        "rejected/audiobooks.parquet": rejected,
        "quality/columns.csv": profile_columns(books),
        "quality/duplicates.csv": union_with_label(duplicate_summaries, "stage"),
    }
    write_outputs(spark, output_dir, outputs)
    return books
