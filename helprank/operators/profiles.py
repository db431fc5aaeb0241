"""Build user and request profiles by enriching source rows with their linked category names."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helprank.functions.values import age_in_years
from helprank.operators.joins import lookup_join
from helprank.schemas import (
    REQUEST_ID,
    REQUEST_PROFILE_SCHEMA,
    USER_ID,
    USER_PROFILE_SCHEMA,
)


def aggregate_category_names(
    links: DataFrame, categories: DataFrame, owner_col: str
) -> DataFrame:
    """Return the comma-separated category `names` for each owner `id`, sorted by code point and keeping duplicates.

    Duplicate links are counted before names are collected, so the collected array never has more entries
    than there are categories, regardless of how many links the owner has.
    """
    link_counts = links.groupBy(F.col(owner_col).alias("id"), "category_id").agg(
        F.count("*").alias("links")
    )
    category_names = categories.filter("name IS NOT NULL").withColumnRenamed(
        "id", "category_id"
    )
    repeated_name = F.expr("name || repeat(',' || name, int(links) - 1)")
    entries = F.sort_array(
        F.collect_list(F.struct("name", repeated_name.alias("text")))
    )
    joined = lookup_join(link_counts, category_names, "category_id", "inner")
    return joined.groupBy("id").agg(F.array_join(entries["text"], ",").alias("names"))


def user_profiles(
    users: DataFrame, interests: DataFrame, categories: DataFrame, run_date: date
) -> DataFrame:
    """Build user profiles with `age` as of the year of `run_date` and category names in `user_interest`."""
    return (
        users.join(
            aggregate_category_names(interests, categories, USER_ID), "id", "left"
        )
        .withColumnRenamed("names", "user_interest")
        .withColumn("age", age_in_years(F.col("date_of_birth"), run_date))
        .to(USER_PROFILE_SCHEMA)
    )


def request_profiles(
    requests: DataFrame, links: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build request profiles, replacing free-text `category` with linked names and null `is_taken` with false."""
    return (
        requests.drop("category")
        .join(aggregate_category_names(links, categories, REQUEST_ID), "id", "left")
        .withColumnRenamed("names", "category")
        .withColumn("is_taken", F.expr("is_taken IS TRUE"))
        .to(REQUEST_PROFILE_SCHEMA)
    )


def select_user_inputs(profiles: DataFrame) -> DataFrame:
    """Select the user columns the model may use, excluding name, contact details, address, occupation and birth date."""
    return profiles.selectExpr(
        f"id AS {USER_ID}",
        "age",
        "district AS user_district",
        "gender",
        "user_interest",
    )


def select_request_inputs(profiles: DataFrame) -> DataFrame:
    """Rename request profile columns to the model's input names."""
    return profiles.withColumnsRenamed(
        {"id": REQUEST_ID, "district": "help_request_district"}
    )


def filter_open_requests(requests: DataFrame) -> DataFrame:
    """Return the profiles of requests that have not been taken."""
    return requests.filter("NOT is_taken")
