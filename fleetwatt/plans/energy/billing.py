"""Compute hourly costs and monthly bills for each site's metered energy."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    explode,
    expr,
    last,
    least,
    lit,
    sequence,
    when,
)

from fleetwatt.functions.numbers import exact_difference, exact_sum
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.plans.energy.meters import (
    ACTIVE,
    FEED,
    REACTIVE,
    extract_hourly_amounts,
    read_responses,
)
from fleetwatt.plans.energy.prices import (
    BLOCK1,
    BLOCK2,
    SPOT,
    compute_effective_prices,
    read_prices,
    series_value,
)
from fleetwatt.session import materialize, run_concurrently
from fleetwatt.warehouse import TableSpec, Warehouse
from fleetwatt.warehouse.rejects import get_rejects_spec

# Monthly series: the producer price index, the four regulated rates per kWh, and the penalty
# multiplier for reactive energy, which is charged at the distribution rate.
PRICE_INDEX = "ipp"
DISTRIBUTION = "distribucion"
REGULATED_RATES = ("transmision", DISTRIBUTION, "perdidas", "restricciones")
REACTIVE_MULTIPLIER = "multiplicador"

# A depot's office is metered separately, under the depot's name with this prefix.
OFFICE_PREFIX = "OF-"


@dataclass(frozen=True)
class Tariff:
    """The terms of the supply agreement.

    Block prices include a sales ``margin`` that is billed monthly, and are indexed relative to
    ``base_index``. In ``capped_year`` the index is capped at ``cap`` times ``cap_start_index``;
    in the following year, indexation resumes from that cap, relative to ``cap_end_index``.
    """

    block_prices: tuple[float, float] = (199.35, 202.68)
    margin: float = 10.0
    base_index: float = 128.63
    capped_year: int = 2022
    cap: float = 1.155
    cap_start_index: float = 147.65
    cap_end_index: float = 176.17
    fee: float = 161403.0
    fee_with_office: float = 139021.0
    office_levy: float = 0.2

    def factor(self, day: Column, index: Column) -> Column:
        """Return the indexation factor for block prices and margin, rounded to 9 decimal places."""
        pre_cap_factor = self.cap_start_index / self.base_index
        capped_factor = pre_cap_factor * least(
            lit(self.cap), index / self.cap_start_index
        )
        post_cap_factor = pre_cap_factor * self.cap * index / self.cap_end_index
        year = F.year(day)
        factor = when(year == self.capped_year, capped_factor).when(
            year == self.capped_year + 1, post_cap_factor
        )
        return when(
            index.isNotNull(), bround(factor.otherwise(index / self.base_index), 9)
        )


TARIFF = Tariff()

HOURLY_ENERGY_COST = TableSpec(
    "hourly_energy_cost",
    """site string, day date, hour int, kwh double, block1_kwh double, block2_kwh double, spot_kwh double,
    factor double, block1_cost double, block2_cost double, spot_cost double""",
    day="day",
)
ENERGY_ACCRUAL = TableSpec(
    "energy_accrual",
    """site string, month date, kwh double, energy_cost double, bus_cost double, reactive_cost double,
    office_cost double, total double""",
    day="month",
)


def resolve_hourly_terms(prices: DataFrame, tariff: Tariff = TARIFF) -> DataFrame:
    """Return the effective price, both block sizes and the indexation factor for each hour with a spot price.

    Block sizes and the index are forward-filled until their next publication. Doing this here, on
    24 rows per day, means the readings of all sites need only an equi-join.
    """
    series = col("series")
    hours = when(series == PRICE_INDEX, sequence(lit(0), lit(23))).otherwise(
        array("hour")
    )
    value = when(series == PRICE_INDEX, col("value")).otherwise(
        coalesce("value", lit(0.0))
    )
    series_by_term = {"cap1": BLOCK1, "cap2": BLOCK2, "index": PRICE_INDEX}
    term_updates = (
        prices.filter(series.isin(SPOT, *series_by_term.values()))
        .select("series", "day", value.alias("value"), explode(hours).alias("hour"))
        .groupBy("day", "hour")
        .agg(*(series_value(name).alias(term) for term, name in series_by_term.items()))
    )
    # There is one row per hour and day, so each window partition is bounded by the number of days.
    cumulative_window = (
        Window.partitionBy("hour")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_terms = term_updates.withColumns(
        {
            term: last(term, ignorenulls=True).over(cumulative_window)
            for term in series_by_term
        }
    )
    return (
        compute_effective_prices(prices)
        .join(filled_terms, ["day", "hour"])
        .fillna(0.0, ["cap1", "cap2"])
        .withColumn("factor", tariff.factor(col("day"), col("index")))
        .select("day", "hour", "effective_price", "cap1", "cap2", "factor")
    )


def allocate_tiers(
    df: DataFrame, amount_col: str, tiers: Sequence[tuple[str, str]], remainder_col: str
) -> DataFrame:
    """Allocate an amount to ordered (output column, cap column) tiers, leaving the excess in ``remainder_col``."""
    df = df.withColumn(remainder_col, col(amount_col))
    for tier_col, cap_col in tiers:
        df = df.withColumn(tier_col, least(remainder_col, cap_col)).withColumn(
            remainder_col, exact_difference(remainder_col, tier_col)
        )
    return df


def compute_hourly_costs(
    amounts: DataFrame, prices: DataFrame, tariff: Tariff = TARIFF
) -> DataFrame:
    """Split each hour's active energy into the two blocks and a spot remainder, and compute the cost of each."""
    active_energy = amounts.filter(col("channel") == ACTIVE).withColumnRenamed(
        "amount", "kwh"
    )
    energy_with_terms = active_energy.join(
        materialize(resolve_hourly_terms(prices, tariff)), ["day", "hour"]
    )
    block_costs = {
        f"block{number}_cost": (price - tariff.margin)
        * col("factor")
        * col(f"block{number}_kwh")
        for number, price in enumerate(tariff.block_prices, start=1)
    }
    allocated = allocate_tiers(
        energy_with_terms,
        "kwh",
        [("block1_kwh", "cap1"), ("block2_kwh", "cap2")],
        "spot_kwh",
    )
    return allocated.withColumns(
        block_costs | {"spot_cost": expr("effective_price * spot_kwh")}
    )


def compute_monthly_bills(
    hourly_costs: DataFrame,
    amounts: DataFrame,
    prices: DataFrame,
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """Compute each depot's monthly bill.

    Office energy is billed separately, so the total includes only a levy on it; ``office_cost``
    shows the full amount.
    """
    join_keys = ["site", "month"]
    month = truncate_to_month("day").alias("month")
    rates = (
        prices.filter("day = trunc(day, 'month')")
        .groupBy(month)
        .agg(
            sum(map(series_value, REGULATED_RATES)).alias("regulated_rate"),
            (series_value(DISTRIBUTION) * series_value(REACTIVE_MULTIPLIER)).alias(
                "reactive_rate"
            ),
        )
    )
    hourly_reactive = amounts.filter(col("channel") == REACTIVE)
    monthly_reactive = hourly_reactive.groupBy("site", month).agg(
        exact_sum("amount").alias("kvarh")
    )
    is_office = col("site").startswith(OFFICE_PREFIX)
    energy_cost = when(is_office, col("block1_cost")).otherwise(
        expr("block1_cost + block2_cost + spot_cost")
    )
    unit_charges = tariff.margin * col("factor") + col("regulated_rate")
    monthly_costs = (
        hourly_costs.groupBy("site", month)
        .agg(
            exact_sum("kwh").alias("kwh"),
            exact_sum(energy_cost).alias("energy_cost"),
            F.max("factor").alias("factor"),
        )
        .join(rates, "month", "left")
        .withColumn("cost", col("energy_cost") + unit_charges * col("kwh"))
    )
    office_costs = monthly_costs.filter(is_office).selectExpr(
        f"substr(site, {len(OFFICE_PREFIX) + 1}) AS site",
        "month",
        "cost AS office_cost",
        "true AS has_office",
    )
    fees = when(
        col("has_office"),
        tariff.fee_with_office + tariff.office_levy * col("office_cost"),
    )
    return (
        monthly_costs.filter(~is_office)
        .join(monthly_reactive, join_keys, "left")
        .join(office_costs, join_keys, "left")
        .selectExpr(
            "*",
            "cost AS bus_cost",
            "coalesce(kvarh, 0) * reactive_rate AS reactive_cost",
        )
        .withColumn(
            "total", col("bus_cost") + col("reactive_cost") + fees.otherwise(tariff.fee)
        )
    )


def _read_inputs(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    futures = run_concurrently(
        spark,
        lambda: read_responses(spark, source_dir),
        lambda: read_prices(spark, source_dir),
    )
    return [future.result() for future in futures]


def hourly_energy_cost(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """Rebuild each site's hourly energy by block and spot market, with its indexed cost."""
    with Warehouse(spark, warehouse_dir).load(HOURLY_ENERGY_COST) as table:
        responses, prices = _read_inputs(spark, source_dir)
        table.replace(
            compute_hourly_costs(extract_hourly_amounts(responses), prices, tariff)
        )
    return table.read()


def energy_accrual(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    tariff: Tariff = TARIFF,
) -> DataFrame:
    """Compute each site's monthly bill from meter responses and prices, ahead of the supplier's invoice.

    Also writes the underlying hourly costs and the rejected responses.
    """
    warehouse = Warehouse(spark, warehouse_dir, "energy_accrual")
    with warehouse.logging_failure(HOURLY_ENERGY_COST.name, ENERGY_ACCRUAL.name):
        responses, prices = _read_inputs(spark, source_dir)
    amounts = materialize(extract_hourly_amounts(responses))
    warehouse.replace_all(
        {
            HOURLY_ENERGY_COST: lambda: compute_hourly_costs(amounts, prices, tariff),
            get_rejects_spec(FEED): lambda: responses.filter("reason IS NOT NULL"),
        }
    )
    with warehouse.load(ENERGY_ACCRUAL) as table:
        table.replace(
            compute_monthly_bills(
                warehouse.read(HOURLY_ENERGY_COST), amounts, prices, tariff
            )
        )
    return table.read()
