"""Fleet dimension queries: machines, operators and sensors.

Text and date work is built-in Column expressions (lengths, case, splitting,
initials, cards, calendar ages); dimension rows never pass through Python.
Changes to a dimension return the new table state plus the changed rows; the
state is written to a new path, never over the path being read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.bands import band
from orelytics.functions.dates import as_date, calendar_age, whole_years
from orelytics.operators.changes import update_where
from orelytics.session import run_dir
from orelytics.sources.tables import Warehouse

AS_OF = "2025-03-31"
EQUIPMENT_COLUMNS = ("equipment_id bigint, equipment_type_id int, type_name string, mine_id int, "
                     "equipment_name string, inventory_number string, manufacturer string, model string, "
                     "year_manufactured int, commissioning_date date, status string, has_video_recorder boolean, "
                     "has_navigation boolean")

# Inventory type codes and the machine class each one names.
INVENTORY_TYPE_NAMES = {"LHD": "loader", "TRK": "truck", "CRT": "cart", "SKP": "skip"}


def mine_machine_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per mine: machine count (0 if none) and machine names joined by ', '
    in binary order (NULL when the mine has none)."""
    wh = Warehouse(spark, base_dir)
    per_mine = wh.dim_equipment.groupBy("mine_id").agg(
        F.count(F.lit(1)).alias("machines"),
        F.array_join(F.array_sort(F.collect_list("equipment_name")), ", ").alias("names"))
    out = (wh.dim_mine.select("mine_id", "mine_name").join(per_mine, "mine_id", "left")
           .withColumn("machines", F.coalesce("machines", F.lit(0))))
    return shape(out, "mine_name string, machines bigint, names string")


MINE_MACHINE_LISTS_SQL = """
SELECT m.mine_name, count(e.equipment_id) AS machines,
       string_agg(e.equipment_name, ', ' ORDER BY e.equipment_name COLLATE C) AS names
FROM dim_mine m LEFT JOIN dim_equipment e ON e.mine_id = m.mine_id GROUP BY m.mine_id, m.mine_name
"""


def shared_inventory_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory numbers held by more than one machine."""
    wh = Warehouse(spark, base_dir)
    out = (wh.dim_equipment.groupBy("inventory_number").agg(F.count(F.lit(1)).alias("machines"))
           .where(F.col("machines") > 1))
    return shape(out, "inventory_number string, machines bigint")


SHARED_INVENTORY_NUMBERS_SQL = """
SELECT inventory_number, count(*) AS machines FROM dim_equipment GROUP BY 1 HAVING count(*) > 1
"""


def low_serial_machines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines whose inventory number ends in '-001' .. '-010'."""
    wh = Warehouse(spark, base_dir)
    out = wh.dim_equipment.where(F.col("inventory_number").rlike(r"-(00[1-9]|010)\z"))
    return shape(out, "equipment_id bigint, inventory_number string")


LOW_SERIAL_MACHINES_SQL = """
SELECT equipment_id, inventory_number FROM dim_equipment WHERE regexp_matches(inventory_number, '-(00[1-9]|010)$')
"""


def machines_by_maker(spark: SparkSession, base_dir: str, needle: str = "ferrox") -> DataFrame:
    """Machines whose maker's name contains ``needle``, case ignored. The
    needle is matched literally (no wildcards)."""
    wh = Warehouse(spark, base_dir)
    out = wh.dim_equipment.where(F.contains(F.collate("manufacturer", "UTF8_LCASE"), F.collate(F.lit(needle), "UTF8_LCASE")))
    return shape(out, "equipment_id bigint, manufacturer string")


MACHINES_BY_MAKER_SQL = """
SELECT equipment_id, manufacturer FROM dim_equipment WHERE contains(lower(manufacturer), 'ferrox')
"""


def surname_prefix_match(spark: SparkSession, base_dir: str, prefix: str = "Ва") -> DataFrame:
    """Every operator with a flag telling whether the surname starts with
    ``prefix`` (exact, case-sensitive code points)."""
    wh = Warehouse(spark, base_dir)
    out = wh.dim_operator.select("operator_id", "last_name",
                                 F.col("last_name").startswith(prefix).alias("matches"))
    return shape(out, "operator_id bigint, last_name string, matches boolean")


SURNAME_PREFIX_MATCH_SQL = """
SELECT operator_id, last_name, starts_with(last_name, 'Ва') AS matches FROM dim_operator
"""


def text_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Character lengths of machine text fields; the total leaves out the
    name and is NULL when a part is."""
    wh = Warehouse(spark, base_dir)
    e = wh.dim_equipment
    out = e.select("equipment_id", F.length("equipment_name").alias("name_len"),
                   F.length("manufacturer").alias("maker_len"), F.length("model").alias("model_len"),
                   F.length("inventory_number").alias("inv_len"),
                   (F.length("manufacturer") + F.length("model") + F.length("inventory_number")).alias("total_len"))
    return shape(out, "equipment_id bigint, name_len int, maker_len int, model_len int, inv_len int, total_len int")


TEXT_LENGTHS_SQL = """
SELECT equipment_id, length(equipment_name) AS name_len, length(manufacturer) AS maker_len, length(model) AS model_len,
       length(inventory_number) AS inv_len, length(manufacturer) + length(model) + length(inventory_number) AS total_len
FROM dim_equipment
"""


def surname_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator surnames in upper and lower case (Unicode rules)."""
    wh = Warehouse(spark, base_dir)
    out = wh.dim_operator.select("operator_id", F.upper("last_name").alias("upper_name"),
                                 F.lower("last_name").alias("lower_name"))
    return shape(out, "operator_id bigint, upper_name string, lower_name string")


SURNAME_CASES_SQL = "SELECT operator_id, upper(last_name) AS upper_name, lower(last_name) AS lower_name FROM dim_operator"


def inventory_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inventory number split on '-' into prefix, type code and integer
    serial, with the type code decoded."""
    wh = Warehouse(spark, base_dir)
    inv = F.col("inventory_number")
    code = F.split_part(inv, F.lit("-"), F.lit(2))
    decoded = None
    for k, v in INVENTORY_TYPE_NAMES.items():
        decoded = F.when(code == k, v) if decoded is None else decoded.when(code == k, v)
    out = wh.dim_equipment.select(
        "equipment_id", F.split_part(inv, F.lit("-"), F.lit(1)).alias("prefix"), code.alias("type_code"),
        F.split_part(inv, F.lit("-"), F.lit(3)).try_cast("int").alias("serial"), decoded.alias("decoded"))
    return shape(out, "equipment_id bigint, prefix string, type_code string, serial int, decoded string")


INVENTORY_PARTS_SQL = """
SELECT equipment_id, split_part(inventory_number, '-', 1) AS prefix, split_part(inventory_number, '-', 2) AS type_code,
       try_cast(split_part(inventory_number, '-', 3) AS INTEGER) AS serial,
       CASE split_part(inventory_number, '-', 2) WHEN 'LHD' THEN 'loader' WHEN 'TRK' THEN 'truck'
            WHEN 'CRT' THEN 'cart' WHEN 'SKP' THEN 'skip' END AS decoded
FROM dim_equipment
"""


def initials_expr(first="first_name", middle="middle_name") -> F.Column:
    """'F.' or 'F.M.' from first and optional middle name."""
    return F.concat(F.left(F.col(first), F.lit(1)), F.lit("."),
                    F.coalesce(F.concat(F.left(F.col(middle), F.lit(1)), F.lit(".")), F.lit("")))


def operator_short_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operator names as 'Last F.M.' and 'F.M. Last'."""
    wh = Warehouse(spark, base_dir)
    ini = initials_expr()
    out = wh.dim_operator.select("operator_id", F.concat_ws(" ", "last_name", ini).alias("short_name"),
                                 F.concat_ws(" ", ini, "last_name").alias("reverse_name"))
    return shape(out, "operator_id bigint, short_name string, reverse_name string")


OPERATOR_SHORT_NAMES_SQL = """
SELECT operator_id, last_name || ' ' || ini AS short_name, ini || ' ' || last_name AS reverse_name
FROM (SELECT operator_id, last_name,
             left(first_name, 1) || '.' || coalesce(left(middle_name, 1) || '.', '') AS ini FROM dim_operator)
"""


def machine_cards(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """One text card per machine; a NULL flag reads 'no', any other NULL
    part (an unknown mine too) makes the card NULL."""
    wh = Warehouse(spark, base_dir)
    d = F.lit(as_date(as_of))

    def yes_no(c):
        return F.when(F.col(c), "yes").otherwise("no")

    e = wh.dim_equipment.join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id", "left")
    card = F.concat(F.col("type_name"), F.lit(" "), F.col("manufacturer"), F.lit(" | "), F.col("mine_name"),
                    F.lit(" | since "), F.date_format("commissioning_date", "dd.MM.yyyy"), F.lit(" | "),
                    whole_years("commissioning_date", d).cast("string"), F.lit(" y | "), F.col("status"),
                    F.lit(" | video: "), yes_no("has_video_recorder"), F.lit(" | nav: "), yes_no("has_navigation"))
    return shape(e.select("equipment_id", card.alias("card")), "equipment_id bigint, card string")


MACHINE_CARDS_SQL = """
SELECT e.equipment_id,
       e.type_name || ' ' || e.manufacturer || ' | ' || m.mine_name || ' | since ' || strftime(e.commissioning_date, '%d.%m.%Y')
       || ' | ' || date_part('year', age(DATE '2025-03-31', e.commissioning_date))::VARCHAR || ' y | ' || e.status
       || ' | video: ' || CASE WHEN e.has_video_recorder THEN 'yes' ELSE 'no' END
       || ' | nav: ' || CASE WHEN e.has_navigation THEN 'yes' ELSE 'no' END AS card
FROM dim_equipment e LEFT JOIN dim_mine m ON m.mine_id = e.mine_id
"""


def machine_ages(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Calendar age of each machine (years, months, days), days in use and
    a class: under 2 years new, 2 to 4 working, else (or unknown) attention."""
    wh = Warehouse(spark, base_dir)
    d = F.lit(as_date(as_of))
    age = calendar_age("commissioning_date", d)
    out = (wh.dim_equipment.select("equipment_id", age.alias("a"),
                                   F.datediff(d, "commissioning_date").alias("days_in_use"))
           .select("equipment_id", "a.years", "a.months", "a.days", "days_in_use",
                   band(F.col("a.years"), [(lambda v: v < 2, "new"), (lambda v: v <= 4, "working")],
                        "attention").alias("age_class")))
    return shape(out, "equipment_id bigint, years int, months int, days int, days_in_use int, age_class string")


def fleet_age_classes(spark: SparkSession, base_dir: str, as_of=AS_OF, fallback="2015-01-01") -> DataFrame:
    """Machines per age class: under 2 years new, up to 5 working, up to 10
    attention, else replace. A missing commissioning date takes ``fallback``."""
    wh = Warehouse(spark, base_dir)
    start = F.coalesce(F.col("commissioning_date"), F.lit(as_date(fallback)))
    years = whole_years(start, F.lit(as_date(as_of)))
    out = (wh.dim_equipment.groupBy(band(years, [(lambda v: v < 2, "new"), (lambda v: v <= 5, "working"),
                                                 (lambda v: v <= 10, "attention")], "replace").alias("age_class"))
           .agg(F.count(F.lit(1)).alias("machines")))
    return shape(out, "age_class string, machines bigint")


FLEET_AGE_CLASSES_SQL = """
SELECT CASE WHEN y < 2 THEN 'new' WHEN y <= 5 THEN 'working' WHEN y <= 10 THEN 'attention' ELSE 'replace' END AS age_class,
       count(*) AS machines
FROM (SELECT date_part('year', age(DATE '2025-03-31', coalesce(commissioning_date, DATE '2015-01-01'))) AS y FROM dim_equipment)
GROUP BY 1
"""


def calibration_status(spark: SparkSession, base_dir: str, as_of=AS_OF) -> DataFrame:
    """Calibration status of every sensor, most urgent first: overdue (more
    than 180 days), soon (150..180), ok; then oldest calibration first."""
    wh = Warehouse(spark, base_dir)
    d = F.lit(as_date(as_of))
    days = F.datediff(d, "calibration_date")
    status = F.when(days > 180, "overdue").when(days.between(150, 180), "soon").otherwise("ok")
    out = (wh.dim_sensor.join(wh.dim_equipment.select("equipment_id", "equipment_name"), "equipment_id", "left")
           .select("sensor_code", "sensor_type", "equipment_name", "calibration_date", days.alias("days_since"),
                   F.date_add("calibration_date", 180).alias("next_calibration"), status.alias("cal_status")))
    urgency = F.when(F.col("cal_status") == "overdue", 1).when(F.col("cal_status") == "soon", 2).otherwise(3)
    out = out.orderBy(urgency, F.col("calibration_date").asc_nulls_last(), "sensor_code")
    return shape(out, "sensor_code string, sensor_type string, equipment_name string, calibration_date date, "
                      "days_since int, next_calibration date, cal_status string")


CALIBRATION_STATUS_SQL = """
SELECT s.sensor_code, s.sensor_type, e.equipment_name, s.calibration_date,
       (DATE '2025-03-31' - s.calibration_date)::INT AS days_since, (s.calibration_date + 180)::DATE AS next_calibration,
       CASE WHEN DATE '2025-03-31' - s.calibration_date > 180 THEN 'overdue'
            WHEN DATE '2025-03-31' - s.calibration_date BETWEEN 150 AND 180 THEN 'soon' ELSE 'ok' END AS cal_status
FROM dim_sensor s LEFT JOIN dim_equipment e ON e.equipment_id = s.equipment_id
"""


# --------------------------------------------------------------------------
# Dimension changes
# --------------------------------------------------------------------------

def send_to_maintenance(spark: SparkSession, base_dir: str, mine: int = 1, year: int = 2018,
                        target_dir: str | None = None) -> DataFrame:
    """Machines of ``mine`` built in or before ``year`` get status
    'maintenance'. Writes the new equipment table to ``target_dir`` and
    returns the changed machines with their old status."""
    wh = Warehouse(spark, base_dir)
    current = wh.dim_equipment
    pred = (F.col("mine_id") == mine) & (F.col("year_manufactured") <= year)
    state, changed = update_where(current, pred, {"status": F.lit("maintenance")}, keep_old=["status"])
    path = target_dir or run_dir(spark, "dim_equipment")
    shape(state, EQUIPMENT_COLUMNS).write.mode("overwrite").parquet(path)
    out = changed.select("equipment_id", "equipment_name", "year_manufactured",
                         F.col("old_status"), "status")
    return shape(out, "equipment_id bigint, equipment_name string, year_manufactured int, old_status string, "
                      "status string")


SEND_TO_MAINTENANCE_SQL = """
SELECT equipment_id, equipment_name, year_manufactured, status AS old_status, 'maintenance' AS status
FROM dim_equipment WHERE mine_id = 1 AND year_manufactured <= 2018
"""


def enable_navigation(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Set ``has_navigation`` on machines where it is false but an active
    NAV sensor is mounted. Writes the new equipment table; returns the
    changed machines."""
    wh = Warehouse(spark, base_dir)
    nav = (wh.dim_sensor.where((F.col("sensor_type") == "NAV") & (F.lower("status") == "active"))
           .select("equipment_id").distinct().withColumn("_nav", F.lit(True)))
    flagged = wh.dim_equipment.join(nav, "equipment_id", "left")
    pred = (F.col("has_navigation") == F.lit(False)) & F.col("_nav").eqNullSafe(True)
    state, changed = update_where(flagged, pred, {"has_navigation": F.lit(True)})
    path = target_dir or run_dir(spark, "dim_equipment")
    shape(state, EQUIPMENT_COLUMNS).write.mode("overwrite").parquet(path)
    return shape(changed, "equipment_id bigint, equipment_name string, has_navigation boolean")


ENABLE_NAVIGATION_SQL = """
SELECT equipment_id, equipment_name, true AS has_navigation FROM dim_equipment e
WHERE has_navigation = false AND EXISTS (SELECT 1 FROM dim_sensor s WHERE s.equipment_id = e.equipment_id
  AND s.sensor_type = 'NAV' AND lower(s.status) = 'active')
"""

