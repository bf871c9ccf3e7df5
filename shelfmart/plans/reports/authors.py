"""Sales by author. A book's sales are attributed in full to each author, not split between them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.operators.ordering import top_n
from shelfmart.plans import shop
from shelfmart.plans.olap.cubes import build_authorship_cube, build_sales_cube
from shelfmart.plans.olap.stars import LiveStar
from shelfmart.sources.sizing import build_sized_session


def top_authors_by_revenue(
    spark: SparkSession, source_dir: str, n: int = 10
) -> DataFrame:
    """Rank the n authors with the highest revenue."""
    measures = {
        "books_sold": "book_count",
        "quantity": "quantity",
        "revenue": "revenue",
    }
    group_by = {"author_id": "author.id", "author_name": "author.name"}
    author_sales = build_sales_cube(LiveStar.at(spark, source_dir)).query(
        measures, group_by
    )
    top_authors = top_n(
        author_sales.dropna(subset="revenue"), "revenue", n, "author_id", "revenue_rank"
    )
    return top_authors.select("revenue_rank", *group_by, *measures)


def top_authors_by_country(
    spark: SparkSession, source_dir: str, n: int = 5
) -> DataFrame:
    """Rank the top `n` authors by revenue within each customer country."""
    star = LiveStar.at(spark, source_dir)
    group_by = {"country_id": "customer.country_id", "author_id": "author.id"}
    author_sales = (
        build_sales_cube(star).query(["revenue"], group_by).dropna(subset="revenue")
    )
    top_authors = top_n(
        author_sales, "revenue", n, "author_id", "revenue_rank", by=["country_id"]
    )
    # Join names onto the small top-N result to avoid carrying them through the shuffles.
    with_names = top_authors.join(shop.get_author_names(star.extracts), "author_id")
    return with_names.join(
        shop.get_countries(star.extracts), "country_id", "left"
    ).select(
        "country_id",
        "country_name",
        "revenue_rank",
        "author_id",
        "author_name",
        "revenue",
    )


def sales_by_author_with_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate sales by author name and year, with totals that count co-authored books once."""
    grouping_sets = {
        "author_year": ["author_name", "order_year"],
        "author": ["author_name"],
        "year": ["order_year"],
        "all": [],
    }
    group_by = {"author_name": "author.name", "order_year": "date.year"}
    source_tables = ["order_line", "cust_order", "book", "author", "book_author"]
    spark = build_sized_session(spark, source_dir, source_tables)
    return build_sales_cube(LiveStar.at(spark, source_dir)).query(
        [*shop.SALES_TOTALS], group_by, totals=grouping_sets
    )


def named_a_to_f(author_name: Column) -> Column:
    return author_name.rlike("^[A-F]")


def sales_for_author_set(
    spark: SparkSession,
    source_dir: str,
    authors: list[str] | Callable[[Column], Column] = named_a_to_f,
) -> DataFrame:
    """Sum monthly sales of books by `authors`, given as a list of names or a name predicate."""
    return build_sales_cube(LiveStar.at(spark, source_dir)).query(
        ["book_count", *shop.SALES_TOTALS],
        {"order_month": "date.month"},
        {"author.name": authors},
    )


def author_book_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count books per author, authors per book, and total author-book pairs."""
    author_attributes = {"author_id": "author.id", "author_name": "author.name"}
    book_attributes = {"book_id": "book.id", "title": "book.title"}
    grouping_sets = {
        "author": [*author_attributes],
        "book": [*book_attributes],
        "all": [],
    }
    cube = build_authorship_cube(LiveStar.at(spark, source_dir))
    counts = cube.query(
        ["pair_count"],
        author_attributes | book_attributes,
        totals=grouping_sets,
        empty_total=True,
    )
    return counts.select(
        "level_name",
        F.coalesce("author_id", "book_id").alias("member_id"),
        F.coalesce("author_name", "title").alias("member_name"),
        "pair_count",
    )
