"""Declarative loads that only rename, clean and cast columns and add a load timestamp."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetwatt.functions.numbers import plain_number
from fleetwatt.functions.text import digits, squish, title_case
from fleetwatt.functions.times import date_key, day_first_day, from_excel_serial_date
from fleetwatt.operators.conform import (
    column_types,
    conform_to_schema,
    normalize_headers,
    snake_case,
)
from fleetwatt.operators.ordering import keep_first
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.warehouse import TableSpec, Warehouse


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading a source into a table.

    Headers are normalised and then mapped through ``renames``. ``tidy`` functions clean a column as a
    string before it is cast to its type in ``columns``. Rows with a null in a ``required`` column are
    dropped, and rows are deduplicated on ``unique_by``, keeping the first when sorted by all columns.
    ``dated_by`` names the column from which ``date_key`` is derived. Every row gets an ``inserted_at``
    timestamp. Undeclared source columns are passed through after the declared ones, so fields added
    upstream are never lost.
    """

    table: str
    columns: str
    renames: Mapping[str, str] = field(default_factory=dict)
    tidy: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    unique_by: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def spec(self) -> TableSpec:
        """The target table spec, excluding undeclared source columns."""
        if self.dated_by:
            return TableSpec(
                self.table,
                f"date_key int, {self.columns}, inserted_at timestamp_ntz",
                day="date_key",
            )
        return TableSpec(self.table, f"{self.columns}, inserted_at timestamp_ntz")

    def spec_for(self, source: DataFrame) -> TableSpec:
        """Return the target table spec, including the source's undeclared columns."""
        return replace(self.spec, columns=self.spec.columns + self._undeclared(source))

    def _undeclared(self, source: DataFrame) -> str:
        source_types = {
            self.renames.get(snake_case(header), snake_case(header)): dtype
            for header, dtype in source.dtypes
        }
        declared = column_types(self.spec.columns)
        return "".join(
            f", `{name}` {dtype}"
            for name, dtype in source_types.items()
            if name and name not in declared
        )

    def apply(self, source: DataFrame, as_of: date) -> DataFrame:
        """Transform the source into rows for the target table."""
        df = normalize_headers(source).withColumnsRenamed(dict(self.renames))
        cleaned_cols = {
            name: clean(col(name).cast("string"))
            for name, clean in self.tidy.items()
            if name in df.columns
        }
        df = conform_to_schema(
            df.withColumns(cleaned_cols), self.columns + self._undeclared(source)
        )
        if self.required:
            df = df.dropna(subset=self.required)
        if self.unique_by:
            df = keep_first(df, self.unique_by, df.columns)
        if self.dated_by:
            df = df.withColumn("date_key", date_key(self.dated_by))
        return df.withColumn(
            "inserted_at", lit(as_of.isoformat()).cast("timestamp_ntz")
        )


def proper_name(text: Column) -> Column:
    """Normalise whitespace and convert to title case."""
    return title_case(squish(text))


def any_day(text: Column) -> Column:
    """Parse a date in day-first, Excel serial or ISO format."""
    return coalesce(
        day_first_day(text, short_day=True),
        from_excel_serial_date(plain_number(text)),
        text.try_cast("date"),
    )


LOAD_SPECS = {
    load.table: load
    for load in (
        LoadSpec(
            "items",
            """item string, description string, commodity_group string, item_type string, order_unit string,
            status string""",
            {
                "itemnum": "item",
                "commoditygroup": "commodity_group",
                "itemtype": "item_type",
                "orderunit": "order_unit",
            },
            tidy={"description": squish},
        ),
        LoadSpec(
            "item_specs",
            "item string, attribute string, text string, number double, changed_at timestamp_ntz",
            {
                "itemnum": "item",
                "assetattrid": "attribute",
                "alnvalue": "text",
                "numvalue": "number",
                "changedate": "changed_at",
            },
        ),
        LoadSpec(
            "maintenance_tasks",
            "system string, description string, hours double, kind string, active boolean",
            {
                "sistem": "system",
                "taskduration": "hours",
                "tipo": "kind",
                "activa": "active",
            },
            tidy={"description": squish},
            required=("description",),
        ),
        LoadSpec(
            "asset_meters",
            "assetnum string, meter string, active boolean, life_to_date double, read_at timestamp_ntz, average double",
            {
                "metername": "meter",
                "lifetodate": "life_to_date",
                "lastreadingdate": "read_at",
            },
            dated_by="read_at",
        ),
        LoadSpec(
            "vendors",
            "vendor string, name string, balance double",
            {"company": "vendor"},
            tidy={"name": squish},
        ),
        LoadSpec(
            "purchase_orders",
            """purchase bigint, revision int, vendor string, status string, priority string, ordered_on date,
            required_on date, total_cost double, currency string""",
            {
                "ponum": "purchase",
                "revisionnum": "revision",
                "orderdate": "ordered_on",
                "requireddate": "required_on",
                "totalcost": "total_cost",
                "currencycode": "currency",
            },
            dated_by="ordered_on",
        ),
        LoadSpec(
            "purchase_order_lines",
            """purchase bigint, line int, item string, store string, ordered double, received double,
            unit_cost double, entered_on date""",
            {
                "ponum": "purchase",
                "polinenum": "line",
                "itemnum": "item",
                "storeloc": "store",
                "orderqty": "ordered",
                "receivedqty": "received",
                "unitcost": "unit_cost",
                "enterdate": "entered_on",
            },
            dated_by="entered_on",
        ),
        LoadSpec(
            "absence_codes",
            "concept int, name string",
            {"cod_conc": "concept", "nom_conc": "name"},
            tidy={"name": proper_name},
            unique_by=("concept",),
        ),
        LoadSpec(
            "diagnosis_codes",
            "diagnosis string, name string",
            {"cod_diag": "diagnosis", "nom_diag": "name"},
            tidy={"diagnosis": squish, "name": proper_name},
            unique_by=("diagnosis",),
        ),
        LoadSpec(
            "distance_budget",
            "month date, company string, bus_class string, buses int, km bigint",
            {
                "mes": "month",
                "empresa": "company",
                "tipologia": "bus_class",
                "ctdad_bus": "buses",
                "kilometros": "km",
            },
            tidy={"month": any_day},
            dated_by="month",
        ),
        LoadSpec(
            "cost_budget",
            "month date, company string, bus_class string, heading string, amount double",
            {
                "mes": "month",
                "empresa": "company",
                "tipologia": "bus_class",
                "rubro": "heading",
                "presupuesto": "amount",
            },
            tidy={"month": any_day},
            dated_by="month",
        ),
        LoadSpec(
            "cash_flow_concepts",
            "company int, concept bigint, description string",
            {
                "id_compania": "company",
                "id_flujo_efectivo": "concept",
                "descripcion": "description",
            },
            tidy={"concept": digits, "description": squish},
            required=("concept",),
            unique_by=("company", "concept"),
        ),
        LoadSpec(
            "working_hours",
            """day date, person bigint, name string, day_hours double, night_hours double, day_overtime double,
            night_overtime double""",
            {
                "fecha": "day",
                "identificacion": "person",
                "nombre": "name",
                "diurnas": "day_hours",
                "nocturnas": "night_hours",
                "extra_diurna": "day_overtime",
                "extra_nocturna": "night_overtime",
            },
            tidy={"day": any_day, "person": digits, "name": proper_name},
            dated_by="day",
        ),
        LoadSpec(
            "driver_ratings",
            """period int, driver bigint, person bigint, absence_score double, infraction_score double,
            accident_score double, total double""",
            {
                "mes_ano": "period",
                "codigo": "driver",
                "cedula": "person",
                "puntuacion_ausencias": "absence_score",
                "puntuacion_infracciones": "infraction_score",
                "puntuacion_accidentes": "accident_score",
                "total_ponderado": "total",
            },
        ),
        LoadSpec(
            "findings",
            "finding bigint, day date, company string, status string, description string",
            {
                "id": "finding",
                "fecha": "day",
                "concesionario": "company",
                "estado": "status",
                "descripcion": "description",
            },
            tidy={"day": any_day, "company": squish, "description": squish},
            dated_by="day",
        ),
        LoadSpec(
            "road_safety_details",
            "case_id bigint, occurred_at timestamp_ntz, opens_on date, closes_on date, fatalities int",
            {
                "id_isv": "case_id",
                "instante": "occurred_at",
                "fecha_inicio_dp": "opens_on",
                "fecha_fin_dp": "closes_on",
                "no_victimas_fat": "fatalities",
            },
            tidy={"opens_on": any_day, "closes_on": any_day},
            dated_by="occurred_at",
        ),
        LoadSpec(
            "breakdown_causes",
            "case_id bigint, plate string, failed_part string, stopped_on date, released_on date",
            {
                "id_dpv": "case_id",
                "placa": "plate",
                "elemento_que_fallo": "failed_part",
                "fecha_de_inmovilizacion": "stopped_on",
                "fecha_de_habilitacion": "released_on",
            },
            tidy={"stopped_on": any_day, "released_on": any_day},
            dated_by="stopped_on",
        ),
    )
}


def plain_table_loads(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    loads: Mapping[str, LoadSpec] = LOAD_SPECS,
) -> DataFrame:
    """Fully reload the tables named in ``sources`` and return each table's row count and latest day."""
    warehouse = Warehouse(spark, warehouse_dir, "plain_table_loads")
    warehouse.replace_all(
        {
            loads[name].spec_for(df): partial(loads[name].apply, df, as_of)
            for name, df in sources.items()
        }
    )
    return warehouse.this_run().select("table_name", "row_count", "max_day")
