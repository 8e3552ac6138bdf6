"""Monthly balance sheet and cash flow statement for each company."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fleetwatt.functions.numbers import exact_difference, exact_sum
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.finance.ledgers import with_group_company
from fleetwatt.plans.finance.reporting import expand_by_company
from fleetwatt.warehouse import TableSpec, Warehouse

BALANCE, CASH_FLOW = "balance", "cash_flow"

# The join key that maps a journal line to its report line in each statement.
MAPPING_KEYS = {BALANCE: "account", CASH_FLOW: "concept"}

COMPANIES = TableSpec("companies", "company int, ledger int, name string")
BALANCE_MAPPINGS = TableSpec(
    "balance_mappings", "company int, account bigint, report_line string"
)
CASH_FLOW_MAPPINGS = TableSpec(
    "cash_flow_mappings", "company int, concept bigint, name string, report_line string"
)
STATEMENTS = TableSpec(
    "financial_statements",
    """statement string, company int, report_line string, month date, company_name string, debit double,
    credit double, closing_balance double""",
    day="month",
)


def build_company_dimension(companies: DataFrame) -> DataFrame:
    """Return one row per company, keyed by its group-level company number."""
    return (
        with_group_company(companies)
        .groupBy("company")
        .agg(*(F.min(c).alias(c) for c in ("ledger", "name")))
    )


def resolve_report_lines(sheets: DataFrame, key: str) -> DataFrame:
    """Return one report line per company and ``key``, taking the minimum on conflict to avoid double counting."""
    mappings = expand_by_company(sheets).filter(col(key).isNotNull())
    return mappings.groupBy("company", key).agg(
        F.min("report_line").alias("report_line")
    )


def map_cash_flow_concepts(concepts: DataFrame, sheets: DataFrame) -> DataFrame:
    """Map each company's cash flow concepts to report lines. Unmapped concepts get a null report line."""
    all_concepts = union_by_name(
        [with_group_company(concepts), resolve_report_lines(sheets, "concept")]
    )
    return all_concepts.groupBy("company", "concept").agg(
        *(F.min(name).alias(name) for name in ("name", "report_line"))
    )


def build_statement_lines(
    journal: DataFrame, mappings: dict[str, DataFrame], companies: DataFrame
) -> DataFrame:
    """Compute debit, credit and closing balance per statement, company, report line and month.

    Postings are pre-aggregated by account or concept and month before joining to the mappings, so
    high-volume accounts do not skew the join.
    """
    amount_aggs = [exact_sum(name).alias(name) for name in ("debit", "credit")]
    postings = with_group_company(journal.dropna(subset=["day", "amount"])).withColumns(
        {
            "month": truncate_to_month("day"),
            "debit": expr("IF(is_credit, NULL, amount)"),
            "credit": expr("IF(is_credit, amount, NULL)"),
        }
    )
    mapped_postings = (
        postings.groupBy("company", key, "month")
        .agg(*amount_aggs)
        .join(mappings[statement], ["company", key], "left")
        .withColumn("statement", lit(statement))
        for statement, key in MAPPING_KEYS.items()
    )
    line_keys = ["statement", "company", "report_line"]
    closing_balance = exact_sum(
        exact_difference("debit", "credit"),
        Window.partitionBy(*line_keys).orderBy("month"),
    )
    return (
        union_by_name(mapped_postings)
        .groupBy(*line_keys, "month")
        .agg(*amount_aggs)
        .withColumn("closing_balance", closing_balance)
        .join(
            companies.selectExpr("company", "name AS company_name"), "company", "left"
        )
    )


def financial_statements(
    spark: SparkSession,
    journal: DataFrame,
    companies: DataFrame,
    concepts: DataFrame,
    balance_sheets: DataFrame,
    cash_flow_sheets: DataFrame,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the company dimension, the balance and cash flow mappings, and the monthly statement lines.

    The first three inputs contain rows from all ledgers and include ``ledger`` and ``company`` columns.

    * ``journal``: ``account``, ``concept``, ``day``, ``amount`` and ``is_credit``.
    * ``companies``: each company's ``name``.
    * ``concepts``: each cash flow ``concept`` and its ``name``.
    * ``balance_sheets``: ``sheet``, ``account`` and ``report_line``.
    * ``cash_flow_sheets``: ``sheet``, ``concept`` and ``report_line``.

    Each posting is counted once per statement. Unmapped postings are grouped under a null report line.
    """
    warehouse = Warehouse(spark, warehouse_dir, "financial_statements")
    warehouse.replace_all(
        {
            COMPANIES: lambda: build_company_dimension(companies),
            BALANCE_MAPPINGS: lambda: resolve_report_lines(balance_sheets, "account"),
            CASH_FLOW_MAPPINGS: lambda: map_cash_flow_concepts(
                concepts, cash_flow_sheets
            ),
        }
    )
    with warehouse.load(STATEMENTS) as table:
        mappings = {
            BALANCE: warehouse.read(BALANCE_MAPPINGS),
            CASH_FLOW: warehouse.read(CASH_FLOW_MAPPINGS),
        }
        table.replace(
            build_statement_lines(journal, mappings, warehouse.read(COMPANIES))
        )
    return table.read()
