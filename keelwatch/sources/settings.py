"""Read a fleet's settings from the workbooks that its engineers maintain manually."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.schemas import DOUBLE, INPUT_TABLES, STRING
from keelwatch.sources.headers import CHANNEL_BY_SHORT_NAME
from keelwatch.sources.uploads import ScanResult
from keelwatch.sources.workbooks import (
    SERVICE_COLUMNS,
    SERVICE_SHEET,
    SheetSchema,
    read_sheets,
)

# Source sheets for each table, as (sheet name, columns, constant column values).
SETTINGS_SHEETS: dict[str, list[tuple[str, SheetSchema, dict[str, str]]]] = {
    "asset_registry": [
        ("ASSET_LIST", {"asset": ("Serial", STRING), "model": ("Model", STRING)}, {})
    ],
    "asset_rules": [
        (
            "ListaParm",
            {
                "asset": ("SN", STRING),
                "match_text": ("Nome da coluna", STRING),
                "target_name": ("Renomear para", STRING),
            },
            {"kind": "rename"},
        ),
        (
            "Splits",
            {
                "asset": ("SN", STRING),
                "match_text": ("Keyword", STRING),
                "target_name": ("Child SN", STRING),
            },
            {"kind": "split"},
        ),
        (
            "Profiles",
            {"asset": ("SN", STRING), "target_name": ("Profile", STRING)},
            {"kind": "profile"},
        ),
    ],
    "invalid_values": [
        ("DadosInvalidos", {"bad_text": (1, STRING)}, {"list_name": "reading"}),
        ("AlertasDelete", {"bad_text": (1, STRING)}, {"list_name": "alert"}),
    ],
    "service_plans": [
        (
            "By Model",
            {
                "model": ("Model", STRING),
                "task": ("Maintenance Name", STRING),
                "task_type": ("Maintenance Type", STRING),
                "target_smh": ("Target SMH", DOUBLE),
                "target_fuel": ("Target Fuel (L)", DOUBLE),
            },
            {},
        )
    ],
    "service_records": [(SERVICE_SHEET, SERVICE_COLUMNS, {})],
}
_OPTIONAL_SHEETS = ("Splits", "Profiles")

# Maps each per-fleet setting to its source sheet.
SHEET_BY_SETTING = {
    "registry": "ASSET_LIST",
    "renames": "ListaParm",
    "invalid_readings": "DadosInvalidos",
    "alert_blocklist": "AlertasDelete",
    "plans": "By Model",
}
# Size of the ID range reserved for each sheet. Exceeds the maximum row count of a sheet.
_IDS_PER_SHEET = 10_000_000


def _read(files: DataFrame, sheets: list[str]) -> ScanResult:
    """Read the given sheets from all ``settings_files`` and report unreadable workbooks."""
    sheet_schemas = {
        sheet: columns
        for sources in SETTINGS_SHEETS.values()
        for sheet, columns, _ in sources
    }
    workbooks = files.selectExpr(
        "workbook_id AS file_id", "fleet_id AS export_id", "payload"
    )
    rows, unreadable = read_sheets(
        workbooks, {sheet: sheet_schemas[sheet] for sheet in sheets}
    )
    errors_by_workbook = unreadable.groupBy(F.col("file_id").alias("workbook_id"))
    return ScanResult(
        rows.withColumnsRenamed({"file_id": "workbook_id", "export_id": "fleet_id"}),
        files.drop("payload").join(
            errors_by_workbook.agg(F.min("problem").alias("problem")), "workbook_id"
        ),
    )


def read_settings(files: DataFrame) -> ScanResult:
    """Read every ``setting`` from all ``settings_files``, with a placeholder row 1 per sheet."""
    rows, unreadable = _read(files, list(SHEET_BY_SETTING.values()))
    setting = F.coalesce(
        *(F.when(rows.sheet == s, name) for name, s in SHEET_BY_SETTING.items())
    )
    settings = rows.withColumn("sheet", setting).withColumnRenamed("sheet", "setting")
    return ScanResult(settings, unreadable)


def drop_empty_settings(settings: DataFrame) -> DataFrame:
    """Drop rows with no setting values, such as header rows and comment-only rows."""
    return settings.filter("has_cells").drop("has_cells")


def get_latest_settings(settings: DataFrame) -> DataFrame:
    """Return the latest version of each setting per fleet. An empty sheet counts as a version."""
    versions = settings.filter("sheet_row = 1").groupBy("fleet_id", "setting")
    versions = versions.agg(F.max("workbook_id").alias("workbook_id"))
    return settings.join(versions, ["workbook_id", "setting"], "left_semi")


def find_missing_settings(settings: DataFrame, files: DataFrame) -> DataFrame:
    """Return (``fleet_id``, ``setting``) for each setting found in none of a fleet's workbooks."""
    expected = files.select(
        "fleet_id", F.explode(F.lit(list(SHEET_BY_SETTING))).alias("setting")
    )
    return expected.subtract(settings.filter("sheet_row = 1").select(*expected.columns))


def read_settings_table(files: DataFrame, name: str) -> DataFrame:
    """Read a manually maintained input table from all ``settings_files`` that contain its sheets.

    IDs are unique and ordered by workbook, then by row. A missing required sheet or an unreadable
    ``.xlsx`` file raises an error, because the run would otherwise publish incorrect results.
    """
    schema = INPUT_TABLES[name]
    sources = SETTINGS_SHEETS[name]
    rows, unreadable = _read(files, [sheet for sheet, _, _ in sources])
    if corrupt_file := unreadable.filter(F.col("upload_name").ilike("%.xlsx")).first():
        raise ValueError(
            f"The workbook {corrupt_file.upload_name} is unreadable: {corrupt_file.problem}"
        )
    sheet_no = (
        F.row_number().over(Window.orderBy("workbook_id", "sheet")).cast("long") - 1
    )
    sheet_numbers = rows.filter("sheet_row = 1").select(
        "workbook_id", "sheet", sheet_no.alias("sheet_no")
    )
    row_id = F.col("sheet_no") * _IDS_PER_SHEET + F.col("sheet_row")
    id_columns = {column: row_id for column in schema.names if column.endswith("_id")}
    sheet_dfs = []
    for sheet, _, constants in sources:
        sheet_df = rows.filter(F.col("sheet") == sheet)
        if sheet not in _OPTIONAL_SHEETS and sheet_df.isEmpty():
            raise FileNotFoundError(f"No readable workbook has the sheet {sheet}.")
        if constants.get("kind") == "rename":
            sheet_df = sheet_df.replace(CHANNEL_BY_SHORT_NAME, subset=["target_name"])
        literal_columns = {column: F.lit(value) for column, value in constants.items()}
        sheet_df = drop_empty_settings(sheet_df).join(
            sheet_numbers, ["workbook_id", "sheet"]
        )
        sheet_dfs.append(sheet_df.withColumns(id_columns | literal_columns).to(schema))
    return reduce(DataFrame.unionByName, sheet_dfs)
