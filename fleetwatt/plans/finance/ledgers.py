"""Group-wide company IDs, ledger dimensions and the shared chart of accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, substring, trim

from fleetwatt.functions.numbers import concat_numeric_key
from fleetwatt.functions.text import squish
from fleetwatt.operators.hierarchy import with_prefix_headings
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.session import materialize
from fleetwatt.warehouse import TableSpec, Warehouse

COMPANIES_PER_LEDGER = 2

# Account code prefix lengths for the class, group, account and sub-account levels.
LEVEL_WIDTHS = (1, 2, 4, 6)

ACCOUNT_TREE = TableSpec(
    "account_tree",
    """company int, account bigint, description string, account_key bigint, level1 string, level2 string,
    level3 string, level4 string""",
)
LEDGER_DIMENSIONS = TableSpec(
    "ledger_dimensions",
    "dimension string, company int, member bigint, member_key bigint, code string, name string",
)


def union_ledgers(*extracts: DataFrame) -> DataFrame:
    """Union the same extract from each ledger, adding a 1-based ``ledger`` ID."""
    return union_by_name(
        df.withColumn("ledger", lit(ledger_id))
        for ledger_id, df in enumerate(extracts, start=1)
    )


def with_group_company(df: DataFrame) -> DataFrame:
    """Map ledger-local company IDs to group-wide IDs, e.g. companies 1 and 2 in ledger 2 become 3 and 4."""
    return df.withColumn(
        "company", col("company") + COMPANIES_PER_LEDGER * (col("ledger") - 1)
    )


def build_chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """Return the distinct accounts of all companies, with their heading at each hierarchy level.

    The first ledger's chart is the master: each code prefix is labelled with the minimum heading
    among that ledger's accounts with the prefix.
    """
    code = col("account").cast("string")
    prefixes = explode(array([substring(code, 1, width) for width in LEVEL_WIDTHS]))
    master_chart = accounts.filter("ledger = 1").select(
        prefixes.alias("prefix"), "heading"
    )
    headings = materialize(
        master_chart.groupBy("prefix").agg(F.min("heading").alias("heading"))
    )
    cleaned = with_group_company(accounts).selectExpr(
        "company", "account", "trim(description) AS description"
    )
    keyed = cleaned.distinct().withColumn(
        "account_key", concat_numeric_key("company", "account")
    )
    return with_prefix_headings(keyed, code, headings, LEVEL_WIDTHS)


def consolidate_members(members: DataFrame) -> DataFrame:
    """Return the distinct dimension members (third parties, cost centres, etc.) of all companies.

    Member IDs are not unique across ledgers, so ``member_key`` prefixes them with the company ID.
    """
    cleaned = with_group_company(members).select(
        "dimension",
        "company",
        "member",
        trim("code").alias("code"),
        squish("name").alias("name"),
    )
    deduplicated = cleaned.dropna(subset=["company", "member"]).distinct()
    return deduplicated.withColumn(
        "member_key", concat_numeric_key("company", "member")
    )


def ledger_dimensions(
    spark: SparkSession, members: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the group's third-party and cost centre dimensions.

    ``members`` has columns ``ledger``, ``company``, ``dimension`` (the dimension name), ``member``
    (the ledger-local row ID), ``code`` and ``name``.
    """
    with Warehouse(spark, warehouse_dir).load(LEDGER_DIMENSIONS) as table:
        table.replace(consolidate_members(members))
    return table.read()


def account_tree(
    spark: SparkSession, accounts: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the four-level account hierarchy for all companies.

    ``accounts`` has columns ``ledger``, ``company``, ``account``, ``description`` and ``heading``
    (the account's parent heading).
    """
    with Warehouse(spark, warehouse_dir).load(ACCOUNT_TREE) as table:
        table.replace(build_chart_of_accounts(accounts))
    return table.read()
