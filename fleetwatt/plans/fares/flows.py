"""Origin-destination flows. Passengers tap only to board, so destinations are inferred from a card's next boarding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnotnull,
    when,
)

from fleetwatt.functions.times import elapsed_seconds
from fleetwatt.operators.groups import top_k
from fleetwatt.operators.scan import OrderedScan, next_row
from fleetwatt.session import materialize
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

MAX_DESTINATIONS = 5

# A boarding within this many minutes of the previous one counts as a transfer.
TRANSFER_MINUTES = 110

PASSENGER_FLOWS = TableSpec(
    "passenger_flows",
    """line string, next_line string, place int, trips bigint, transfers bigint, cards bigint, share double,
    estimated_trips double""",
)


def chain_trips(taps: DataFrame) -> DataFrame:
    """Return each distinct boarding's ``card`` and ``line``, with the ``next_line`` and ``seconds`` to the next one.

    The last two are null if the card does not board again that day, or if the card or timestamp is null.
    Handles any number of taps per card, such as on the cards staff use to let passengers through.
    """
    boardings = (
        taps.filter("linea IS NOT NULL")
        .selectExpr(
            "numero_tarjeta AS card",
            "fecha_transaccion AS at",
            "linea AS line",
            "estacion_parada AS stop",
        )
        .distinct()
        .withColumn("day", col("at").cast("date"))
    )
    chained = (
        OrderedScan.over(boardings, ["card", "day"], ["at", "line"])
        .running({"next": next_row("at", "line")})
        .rows()
    )
    next_boarding = when(isnotnull("card") & isnotnull("at"), col("next"))
    return chained.select(
        "card",
        "line",
        next_boarding["line"].alias("next_line"),
        elapsed_seconds("at", next_boarding["at"]).alias("seconds"),
    )


def get_top_flows(
    trips: DataFrame, destinations: int, transfer_minutes: int
) -> DataFrame:
    """Return each line's top destination lines by trip count, breaking ties by name.

    ``share`` is the fraction of the line's trips with a known next boarding, and ``estimated_trips``
    extrapolates it to all of the line's boardings.
    """
    flows = materialize(
        trips.groupBy("line", "next_line").agg(
            count("*").alias("trips"),
            count_if(col("seconds") <= 60 * transfer_minutes).alias("transfers"),
            count_distinct("card").alias("cards"),
        )
    )
    totals = flows.groupBy("line").agg(
        F.sum("trips").alias("boardings"),
        expr("sum(trips) FILTER (WHERE next_line IS NOT NULL) AS followed"),
    )
    ranked = top_k(
        flows.filter("next_line IS NOT NULL"),
        [desc("trips"), "next_line"],
        destinations,
        ["line"],
    )
    flow_shares = ranked.join(totals, "line").withColumn(
        "share", expr("trips / followed")
    )
    return flow_shares.withColumn("estimated_trips", expr("share * boardings")).drop(
        "boardings", "followed"
    )


def passenger_flows(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    destinations: int = MAX_DESTINATIONS,
    transfer_minutes: int = TRANSFER_MINUTES,
) -> DataFrame:
    """Rebuild the line-to-line passenger flows used to plan connections and through services."""
    with Warehouse(spark, warehouse_dir).load(PASSENGER_FLOWS) as table:
        trips = chain_trips(read_table(spark, source_dir, "fare_taps"))
        table.replace(get_top_flows(trips, destinations, transfer_minutes))
    return table.read()
