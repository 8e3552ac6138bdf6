"""Employee dimension and workforce tables. Child records are nested in each employee row, so they need no joins."""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    exists,
    explode_outer,
    expr,
    lag,
    lit,
    trim,
    year,
)

from fleetwatt.functions.rules import bucketize, decode, is_true
from fleetwatt.functions.text import title_case
from fleetwatt.functions.times import calendar_months_between
from fleetwatt.operators.reshape import entries
from fleetwatt.plans.people.addresses import geocode_home_addresses, upsert_coordinates
from fleetwatt.settings import DEFAULT_AS_OF
from fleetwatt.sources.tables import read_table
from fleetwatt.warehouse import TableSpec, Warehouse

# Cost centres for project staff, who are on the payroll but not part of operations.
PROJECT_COST_CENTRES = (2011, 2012)

# Social security fund types: pension, occupational risk, family allowance and health.
FUNDS = ("AFP", "ARP", "CCF", "EPS")

# Initial training programme by job title.
PROGRAMMES = {"Operador/A De Bus": "Experto", "Operador/A Padron": "Experto"}

# Generations by exclusive upper bound on birth year. Out-of-range and unknown years use OTHER_GENERATION.
OTHER_GENERATION = "Alfa"
GENERATIONS = (
    (1946, OTHER_GENERATION),
    (1965, "BabyBoomer"),
    (1980, "Generacion X"),
    (2001, "Generacion Y"),
    (2011, "Generacion Z"),
)

# Tenure bands by upper bound in months.
TENURE_BANDS = ((6, "0-6"), (12, "06-12"), (18, "12-18"), (24, "18-24"))
LONG_TENURE = "Mas de 24"

# One year below pension age, by sex.
NEAR_PENSION_AGE = {"M": 61, "F": 56}

# Relationship codes used by the payroll system.
RELATIONSHIPS = {
    "H": "Hijo",
    "C": "Conyuge",
    "P": "Padre",
    "M": "Madre",
    "J": "Hijastro",
    "T": "Tio",
    "R": "Referencia",
    "B": "Beneficiario",
}

EMPLOYEE_DIMENSION = TableSpec(
    "employee_dimension",
    """cod_empl bigint, nro_cont int, company string, name string, job string, hired_on date, ended_on date,
    exit_reason string, age int, birthday date, afp string, arp string, ccf string, eps string, programme string,
    turnover boolean, address string, latitude double, longitude double""",
    day="hired_on",
)
WORKFORCE_PROFILE = TableSpec(
    "workforce_profile",
    """cod_empl bigint, nro_cont int, cod_empr string, fec_cont date, age int, generation string,
    tenure_months int, tenure_band string, near_pension boolean, age_range string""",
    day="fec_cont",
)
EMPLOYEE_DEPENDANTS = TableSpec(
    "employee_dependants",
    "cod_empl bigint, company string, hired_on date, relative_name string, relationship string, relative_age int",
    day="hired_on",
)
CURRENT_LICENCES = TableSpec(
    "current_licences", "cod_empl bigint, licence string, expires_on date"
)


def _age(birth_date_col: str, as_of: date) -> Column:
    """Return the age reached in the year of ``as_of``, following the personnel reports' convention."""
    return as_of.year - year(birth_date_col)


def age_range(birth_date_col: str, as_of: date) -> Column:
    """Return the age range of a person's generation in the year of ``as_of``, labelled as in the personnel reports."""
    year_bounds = [upper_bound for upper_bound, _ in GENERATIONS]
    default_label = f"Mayor de {as_of.year - year_bounds[-1] + 1}"
    ranges = [
        (upper, f" {as_of.year - upper + 1}-{as_of.year - lower}")
        for lower, upper in pairwise(year_bounds)
    ]
    return coalesce(
        bucketize(
            year(birth_date_col),
            [(year_bounds[0], default_label), *ranges],
            default_label,
        ),
        lit(default_label),
    )


def _exclude_project_staff(employees: DataFrame) -> DataFrame:
    is_project_staff = exists(
        "contracts", lambda contract: contract["cod_ccos"].isin(*PROJECT_COST_CENTRES)
    )
    return employees.filter(~is_true(is_project_staff))


def _is_turnover() -> Column:
    """Flag contracts that count as turnover rather than renewals.

    With an employee's contracts sorted active first, then by latest end date, a renewal has the same
    hire date as the preceding row.
    """
    window = Window.partitionBy("cod_empl").orderBy(
        asc_nulls_last("ind_acti"), desc_nulls_last("fec_venc"), "place"
    )
    return ~is_true(col("fec_cont") == lag("fec_cont").over(window))


def build_employee_dimension(
    employees: DataFrame, coordinates: DataFrame, as_of: date
) -> DataFrame:
    """Build one row per contract outside the project cost centres, with employee details, funds and home location."""

    def get_fund_name(fund_type: str) -> Column:
        fund_names = F.filter("funds", lambda fund: fund["tip_enti"] == fund_type)[
            "nom_enti"
        ]
        return trim(array_max(fund_names)).alias(fund_type.lower())

    details = employees.select(
        "cod_empl", "nom_empl", "ape_empl", "fec_naci", "dir_resi", "funds", "contracts"
    )
    enriched_employees = geocode_home_addresses(details, coordinates).select(
        "cod_empl",
        title_case(concat("nom_empl", lit(" "), "ape_empl")).alias("name"),
        _age("fec_naci", as_of).alias("age"),
        add_months("fec_naci", 12 * _age("fec_naci", as_of)).alias("birthday"),
        *map(get_fund_name, FUNDS),
        "address",
        "latitude",
        "longitude",
        "contracts",
    )
    return (
        entries(
            enriched_employees,
            "contracts",
            *enriched_employees.columns[:-1],
            position="place",
        )
        .withColumn("turnover", _is_turnover())
        .filter(~is_true(col("cod_ccos").isin(*PROJECT_COST_CENTRES)))
        .withColumnsRenamed(
            {"cod_empr": "company", "fec_cont": "hired_on", "fec_venc": "ended_on"}
        )
        .withColumns(
            {"job": title_case(trim("nom_carg")), "exit_reason": trim("nom_mdej")}
        )
        .withColumn("programme", decode("job", PROGRAMMES))
    )


def compute_demographics(employees: DataFrame, as_of: date) -> DataFrame:
    """Compute age, generation, age range, tenure and a near-pension flag for each distinct contract."""
    contracts = entries(
        _exclude_project_staff(employees),
        "contracts",
        "cod_empl",
        "fec_naci",
        "sex_empl",
    )
    generation = bucketize(year("fec_naci"), GENERATIONS, OTHER_GENERATION)
    return (
        contracts.select(
            "cod_empl", "nro_cont", "cod_empr", "fec_cont", "fec_naci", "sex_empl"
        )
        .distinct()
        .withColumns(
            {
                "age": _age("fec_naci", as_of),
                "tenure_months": calendar_months_between("fec_cont", lit(as_of)),
            }
        )
        .withColumns(
            {
                "generation": coalesce(generation, lit(OTHER_GENERATION)),
                "age_range": age_range("fec_naci", as_of),
                "tenure_band": bucketize("tenure_months", TENURE_BANDS, LONG_TENURE),
                "near_pension": is_true(
                    col("age") >= decode("sex_empl", NEAR_PENSION_AGE)
                ),
            }
        )
    )


def get_relatives_by_contract(employees: DataFrame, as_of: date) -> DataFrame:
    """Return one row per contract and relative. The relative columns are null for employees with no relatives."""
    contracts = entries(
        _exclude_project_staff(employees), "contracts", "cod_empl", "relatives"
    )
    return contracts.withColumn(
        "relative", explode_outer(array_compact("relatives"))
    ).select(
        "cod_empl",
        col("cod_empr").alias("company"),
        col("fec_cont").alias("hired_on"),
        col("relative.nom_fami").alias("relative_name"),
        decode(
            "relative.tip_rela", RELATIONSHIPS, default=col("relative.tip_rela")
        ).alias("relationship"),
        _age("relative.fec_naci", as_of).alias("relative_age"),
    )


def get_latest_licences(employees: DataFrame) -> DataFrame:
    """Return each employee's licence with the latest expiry. Null expiries rank highest; ties use the last entry."""
    latest_licence = expr(
        """array_max(transform(array_compact(licences), (licence, place) ->
            struct(licence.fec_venc IS NULL, licence.fec_venc AS expires_on, place, licence.num_docu AS licence)))"""
    )
    licences = employees.select("cod_empl", latest_licence.alias("latest")).filter(
        "latest IS NOT NULL"
    )
    return licences.select("cod_empl", "latest.licence", "latest.expires_on")


def employee_dimension(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reload the employee dimension, one row per contract. The stored table also has home address and coordinates."""
    warehouse = Warehouse(spark, warehouse_dir, "employee_dimension")
    coordinates = upsert_coordinates(warehouse, source_dir)
    with warehouse.load(EMPLOYEE_DIMENSION) as table:
        table.replace(
            build_employee_dimension(
                read_table(spark, source_dir, "employees"), coordinates, as_of
            )
        )
    return table.read().drop("address", "latitude", "longitude")


def workforce_profile(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reload the workforce profile by generation, tenure and proximity to pension age.

    The stored table also includes the generation's age range.
    """
    with Warehouse(spark, warehouse_dir).load(WORKFORCE_PROFILE) as table:
        table.replace(
            compute_demographics(read_table(spark, source_dir, "employees"), as_of)
        )
    return table.read().drop("age_range")


def employee_dependants(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Reload the employees' relatives with relationship and age, for planning family benefits."""
    with Warehouse(spark, warehouse_dir).load(EMPLOYEE_DEPENDANTS) as table:
        table.replace(
            get_relatives_by_contract(read_table(spark, source_dir, "employees"), as_of)
        )
    return table.read()


def current_licences(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reload each employee's driving licence with the latest expiry date."""
    with Warehouse(spark, warehouse_dir).load(CURRENT_LICENCES) as table:
        table.replace(get_latest_licences(read_table(spark, source_dir, "employees")))
    return table.read()
