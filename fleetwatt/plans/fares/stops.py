"""The busiest stops by boardings, and each stop's share of its line's distinct cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, try_divide

from fleetwatt.operators.groups import top_k, with_distinct_count
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

NETWORK_PLACES, LINE_PLACES = 100, 5

BUSIEST_STOPS = TableSpec(
    "busiest_stops",
    """scope string, line string, stop string, place int, taps bigint, cards bigint, line_cards bigint,
    card_share double""",
)


def rank_stops(
    taps: DataFrame,
    network_places: int = NETWORK_PLACES,
    line_places: int = LINE_PLACES,
) -> DataFrame:
    """Return the top stops by tap count, network-wide and per line, with their share of the line's distinct cards.

    Resent taps are deduplicated. Ties are broken by line and stop. ``line_cards`` includes cards with no known stop.
    """
    tap_counts = materialize(
        taps.filter("linea IS NOT NULL")
        .distinct()
        .selectExpr(
            "linea AS line", "estacion_parada AS stop", "numero_tarjeta AS card"
        )
        .groupBy("line", "stop", "card")
        .count()
    )
    agg_exprs = F.sum("count").alias("taps"), count("card").alias("cards")
    stop_totals = (
        tap_counts.filter("stop IS NOT NULL").groupBy("line", "stop").agg(*agg_exprs)
    )
    order_by = [desc("taps"), "line", "stop"]
    rankings = {
        "network": top_k(stop_totals, order_by, network_places),
        "line": top_k(stop_totals, order_by, line_places, ["line"]),
    }
    top_stops = materialize(
        union_by_name(
            ranked.withColumn("scope", lit(scope)) for scope, ranked in rankings.items()
        )
    )
    with_line_cards = with_distinct_count(
        top_stops, ["line"], "card", "line_cards", among=tap_counts
    )
    return with_line_cards.withColumn("card_share", try_divide("cards", "line_cards"))


def busiest_stops(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    network_places: int = NETWORK_PLACES,
    line_places: int = LINE_PLACES,
) -> DataFrame:
    """Rebuild the network-wide and per-line stop rankings, with exact distinct card counts."""
    with Warehouse(spark, warehouse_dir).load(BUSIEST_STOPS) as table:
        table.replace(
            rank_stops(
                read_table(spark, source_dir, "fare_taps"), network_places, line_places
            )
        )
    return table.read()
