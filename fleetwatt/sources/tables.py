"""Schemas and readers for the source systems' Parquet extracts, using the original column names."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

HOUR_COLUMNS = [f"hora{hour}" for hour in range(24)]

SCHEMAS = {
    "telemetry_frames": """
        id_vehiculo string, tipo_trama string, fecha_archivo date, id_ruta string,
        fecha_hora_lectura_dato string, fecha_hora_envio_dato string,
        localizacion_vehiculo struct<latitud: string, longitud: string>,
        codigo_evento string, codigo_alarma string, nivel_alarma string, codigo_comportamiento_anomalo int,
        estimacion_ocupacion_abordo int, estimacion_ocupacion_bajan int, estimacion_ocupacion_suben int,
        aceleracion_vehiculo double, velocidad_vehiculo double, estado_desgaste_frenos double,
        nivel_restante_energia double""",
    "bus_activity": """
        codigo_bus string, fecha date, fragmento string, numero_bus bigint, linea string, id_ruta bigint,
        sentido_ruta string, coche int, viaje_linea int, descripcion string, hora_llegada timestamp_ntz,
        hora_referencia timestamp_ntz, conductor string, nombre_conductor string, acciones_regulatorias string""",
    "trip_details": """
        vehiculo string, fecha string, operador string, linea string, sentido string, cumplimiento string,
        d_hora_real timestamp_ntz, dur_teor timestamp_ntz, dur_real timestamp_ntz, longitud_ruta string,
        distancia_computable string""",
    "fare_taps": """
        archivo string, sistema string, fecha_clearing date, fecha_transaccion timestamp_ntz,
        numero_tarjeta string, id_vehiculo string, operador string, linea string, estacion_parada string,
        valor double""",
    "charge_transactions": """
        id bigint, pulled_on date, charge_box_name string, connector_name string, start_event_timestamp string,
        stop_event_timestamp string, start_value string, stop_value string, total_value int, stop_reason string,
        moduleid string, vehicle_info string""",
    "charger_errors": """
        id string, error_timestamp timestamp_ntz, charge_box_alias string, connector_id bigint, error_code string,
        vendor_error_code int, error_description string, error_alarm string, error_source string""",
    "quality_cases": """
        fila bigint, familia string, etapa int, exportado date, id_caso bigint, estado string, empresa string,
        fecha timestamp_ntz, f_inicio_dp date, f_cierre_dp date, descripcion string, tipo_novedad string,
        puntos int, gravedad_evento string, cumplimiento string, eval_puntualidad string, despacho_inicial int,
        km_programado double, km_definitivo double, trv int, tev int, trs int, tes int, ecp int, ep int, vr int,
        pe int, cc int, me int, te int, ttr int, falgie int, falgcpas int, falgbpan int, falgim int""",
    "assets": """
        assetnum string, assettype string, description string, serialnum string, siteid string, status string,
        installdate date, batery_max_cap int, modules array<string>,
        specs array<struct<assetattrid: string, alnvalue: string, numvalue: double>>,
        plans array<struct<pmnum: string, description: string, readingatnextwo: double, lastreading: string,
            average: double>>,
        readings array<struct<metername: string, measureunitid: string, readingdate: timestamp_ntz,
            reading: double, delta: double>>""",
    "work_orders": """
        wonum bigint, parent bigint, woclass string, worktype string, descriptionclass string, status string,
        description string, assetnum string, siteid string, reportdate timestamp_ntz, lectodom double,
        fechalectodom timestamp_ntz,
        history array<struct<status: string, changedate: timestamp_ntz>>,
        cost_lines array<struct<kind: string, itemnum: string, usetype: string, quantity: double,
            unitcost: double, linecost: double, actualdate: timestamp_ntz>>,
        planned array<struct<itemnum: string, itemqty: double, requiredate: date>>""",
    "employees": """
        cod_empl bigint, cod_inte string, nom_empl string, ape_empl string, sex_empl string, fec_naci date,
        dir_resi string,
        contracts array<struct<nro_cont: int, cod_empr: string, nom_carg: string, cod_ccos: int,
            ind_acti: string, fec_cont: date, fec_venc: date, nom_mdej: string>>,
        funds array<struct<tip_enti: string, nom_enti: string>>,
        absences array<struct<cod_empr: string, cod_conc: int, fec_desd: date, fec_hast: date, can_ause: int>>,
        leaves array<struct<cod_empr: string, cod_conc: int, fec_desd: date, fec_hast: date, cod_diar: string>>,
        vacations array<struct<cod_empr: string, tip_liqu: string, fec_cau1: date, dia_tomt: int, dia_tomd: int>>,
        payroll array<struct<cod_empr: string, cod_conc: int, fec_acum: date, can_acum: double,
            val_acum: double>>,
        licences array<struct<num_docu: string, fec_venc: date>>,
        relatives array<struct<nom_fami: string, tip_rela: string, fec_naci: date>>""",
    "market_series": "serie string, fecha string, pulled_on date, valor string, "
    + ", ".join(f"{name} double" for name in HOUR_COLUMNS),
    "landed_files": "file_path string, feed string, site string, fetched_at timestamp_ntz, body string, content binary",
    "charger_fault_codes": """
        code bigint, severity string, ocpp_error_code string, details string, suggested_action string""",
    "purchase_request_lines": """
        prlineid bigint, prnum bigint, siteid string, prlinenum int, itemnum string, storeloc string,
        orderqty double, unitcost double, polineid bigint, status string, issuedate timestamp_ntz,
        requireddate timestamp_ntz, area string, requestedby string""",
    "purchase_order_lines": """
        polineid bigint, ponum bigint, revisionnum int, polinenum int, siteid string, itemnum string,
        storeloc string, orderqty double, unitcost double, receiptscomplete int, status string, vendor string,
        orderdate timestamp_ntz, requireddate timestamp_ntz,
        receipts array<struct<matrectransid: bigint, issuetype: string, actualdate: timestamp_ntz,
            quantity: double, rejectqty: double, linecost: double>>""",
    "fleet_budget": """
        hoja string, mes string, empresa string, tipologia string, patio string, ctdad_bus int,
        kilometros bigint, rubro string, presupuesto bigint""",
}


def table_path(source_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a single file or a folder of files."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


def empty_table(spark: SparkSession, columns: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from joins and unions."""
    return spark.sql(
        f"SELECT record.* FROM (SELECT CAST(NULL AS struct<{columns}>) AS record) LIMIT 0"
    )


def literal_table(
    spark: SparkSession, columns: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan, so Spark knows its exact size."""
    if not rows:
        return empty_table(spark, columns)
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), names=schema.names), schema
    )
