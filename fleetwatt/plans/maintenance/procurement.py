"""Procurement jobs: purchase request status, goods receipt lead times and vendor performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from fleetwatt.functions.numbers import exact_difference, exact_sum
from fleetwatt.functions.rules import decode
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.operators.ordering import keep_last
from fleetwatt.operators.reshape import entries
from fleetwatt.operators.robust import exact_median
from fleetwatt.operators.skew import salted_join
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Goods movement types and the status code of a cancelled order.
RECEIPT, RETURN = "RECIBO", "DEVOLVER"
CANCELLED = "CAN"

# Each order revision repeats its lines with new IDs, so (ponum, polinenum) is the stable business key.
# A line missing either value cannot be tracked across revisions and falls back to its own polineid.
_ORDER_LINE = "struct(ponum, polinenum, IF(ponum IS NULL OR polinenum IS NULL, polineid, NULL) AS alone) AS order_line"

GOODS_RECEIPTS = TableSpec(
    "goods_receipts",
    """purchase bigint, item bigint, quantity double, received_on date, ordered_on date, requester string,
    lead_days int, late_days int""",
    day="received_on",
)
PURCHASE_REQUESTS = TableSpec(
    "purchase_request_status",
    """request bigint, item string, issued_on date, status string, requested double, ordered double,
    received double, progress string""",
    day="issued_on",
)
VENDOR_PERFORMANCE = TableSpec(
    "vendor_delivery_performance",
    """vendor string, month date, receipts bigint, purchases bigint, spend double, median_lead_days double,
    on_time_share double, rejected_share double""",
    day="month",
)


def get_current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Return each order line's latest ``ordered`` quantity and the total ``received`` across all revisions.

    Movements are deduplicated, and ``received`` excludes rejected and returned goods. Cancelled lines
    have a null ``ordered`` and are dropped unless their net received quantity is positive.
    """
    accepted_qty = exact_difference(
        coalesce("quantity", lit(0.0)), coalesce("rejectqty", lit(0.0))
    )
    received_totals = (
        entries(order_lines, "receipts", expr(_ORDER_LINE))
        .distinct()
        .groupBy("order_line")
        .agg(
            exact_sum(
                decode("issuetype", {RECEIPT: accepted_qty, RETURN: -F.abs("quantity")})
            ).alias("received")
        )
    )
    revisions = order_lines.selectExpr(
        _ORDER_LINE, "revisionnum", "polineid", "status", "orderqty"
    )
    is_cancelled = col("status").eqNullSafe(CANCELLED)
    return (
        keep_last(revisions, ["order_line"], ["revisionnum", "polineid"])
        .join(received_totals, "order_line", "left")
        .filter(~is_cancelled | (col("received") > 0))
        .select(
            "order_line",
            when(~is_cancelled, col("orderqty")).alias("ordered"),
            "received",
        )
    )


def compute_request_progress(
    request_lines: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute requested, ordered and received quantities and fulfilment status per request and item.

    A request line may reference any revision of an order line. An order line referenced by several lines
    of a request is counted once per request and item. Lines with a null item (such as services) or a null
    request are still tracked, and are grouped under the null value.
    """
    keyed_requests = request_lines.selectExpr(
        "*", "struct(prnum AS request, itemnum AS item) AS wish"
    )
    order_line_refs = keyed_requests.select("wish", "polineid").filter(
        "polineid IS NOT NULL"
    )
    matched_lines = salted_join(
        order_line_refs,
        order_lines.selectExpr("polineid", _ORDER_LINE),
        ["polineid"],
        "inner",
    )
    matched_lines = materialize(matched_lines.drop("polineid").distinct())
    order_totals = (
        salted_join(
            matched_lines, get_current_order_lines(order_lines), ["order_line"], "inner"
        )
        .groupBy("wish")
        .agg(*(exact_sum(name).alias(name) for name in ("ordered", "received")))
    )
    progress = expr(
        """CASE WHEN ordered IS NULL THEN 'not ordered' WHEN received <= 0 THEN 'ordered'
            WHEN received < requested THEN 'partly received' ELSE 'received' END"""
    )
    return (
        keyed_requests.groupBy("wish")
        .agg(
            exact_sum("orderqty").alias("requested"),
            F.min("issuedate").alias("issued_on"),
            min_by("status", "prlineid").alias("status"),
        )
        .join(order_totals, "wish", "left")
        .select("wish.*", "*", progress.alias("progress"))
        .drop("wish")
    )


def compute_vendor_performance(order_lines: DataFrame) -> DataFrame:
    """Compute volume, spend, median lead time, on-time rate and rejection rate per vendor and receipt month.

    Receipts with a null vendor are grouped together. Movements are deduplicated within each order line.
    """
    received_on = col("actualdate").cast("date")
    receipts = materialize(
        entries(
            order_lines,
            "receipts",
            "polineid",
            "ponum",
            "vendor",
            "orderdate",
            "requireddate",
        )
        .filter((col("issuetype") == RECEIPT) & received_on.isNotNull())
        .distinct()
        .select(
            struct("vendor", truncate_to_month(received_on).alias("month")).alias(
                "key"
            ),
            datediff(received_on, col("orderdate").cast("date")).alias("lead_days"),
            (received_on <= col("requireddate").cast("date"))
            .cast("int")
            .alias("on_time"),
            *("ponum", "quantity", "rejectqty", "linecost"),
        )
    )
    totals = receipts.groupBy("key").agg(
        count("*").alias("receipts"),
        count_distinct("ponum").alias("purchases"),
        exact_sum("linecost").alias("spend"),
        avg("on_time").alias("on_time_share"),
        *(exact_sum(name).alias(name) for name in ("quantity", "rejectqty")),
    )
    medians = exact_median(receipts, ["key"], "lead_days", "median_lead_days")
    return totals.join(medians, "key", "left").selectExpr(
        "key.*", "*", "IF(quantity > 0, rejectqty / quantity, NULL) AS rejected_share"
    )


def compute_receipt_lead_times(
    receipts: DataFrame, purchases: DataFrame, requesters: DataFrame
) -> DataFrame:
    """Compute the days from the order date and from the required date to each receipt."""
    enriched_purchases = purchases.join(requesters, "requester_id", "left")
    return salted_join(receipts, enriched_purchases, ["purchase"], "left").selectExpr(
        "*",
        "datediff(received_on, ordered_on) AS lead_days",
        "datediff(received_on, required_on) AS late_days",
    )


def procurement_lead_times(
    spark: SparkSession,
    receipts: DataFrame,
    purchases: DataFrame,
    requesters: DataFrame,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Reload the goods receipts with lead time and days late.

    * ``receipts``: ``purchase``, ``item``, ``quantity`` and ``received_on``.
    * ``purchases``: ``ordered_on``, ``required_on`` and ``requester_id`` for each ``purchase``.
    * ``requesters``: the ``requester`` name for each ``requester_id``.
    """
    with Warehouse(spark, warehouse_dir, "procurement_lead_times").load(
        GOODS_RECEIPTS
    ) as table:
        table.replace(compute_receipt_lead_times(receipts, purchases, requesters))
    return table.read()


def purchase_request_status(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload the fulfilment status of each requested item, tracked across order revisions and receipts."""
    with Warehouse(spark, warehouse_dir).load(PURCHASE_REQUESTS) as table:
        source_tables = (
            read_table(spark, source_dir, name)
            for name in ("purchase_request_lines", "purchase_order_lines")
        )
        table.replace(compute_request_progress(*source_tables))
    return table.read()


def vendor_delivery_performance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload each vendor's monthly spend, lead time, on-time rate and rejection rate."""
    with Warehouse(spark, warehouse_dir).load(VENDOR_PERFORMANCE) as table:
        table.replace(
            compute_vendor_performance(
                read_table(spark, source_dir, "purchase_order_lines")
            )
        )
    return table.read()
