"""Field names, positions and record types of the telemetry data."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 32 columns of a readings file, in file order.
READING_COLUMNS = [
    "date",
    "serial_number",
    "model",
    "failure",
    "vault_id",
    "s1_read_error_rate",
    "s2_throughput_performance",
    "s3_spin_up_time",
    "s4_start_stop_count",
    "s5_reallocated_sector_count",
    "s7_seek_error_rate",
    "s8_seek_time_performance",
    "s9_power_on_hours",
    "s10_spin_retry_count",
    "s12_power_cycle_count",
    "s173_wear_leveling_count",
    "s174_unexpected_power_loss_count",
    "s183_sata_downshift_count",
    "s187_reported_uncorrectable_errors",
    "s188_command_timeout",
    "s189_high_fly_writes",
    "s190_airflow_temperature_cel",
    "s191_g_sense_error_rate",
    "s192_power_off_retract_count",
    "s193_load_unload_cycle_count",
    "s194_temperature_celsius",
    "s197_current_pending_sector_count",
    "s198_offline_uncorrectable",
    "s199_udma_crc_error_count",
    "s240_head_flying_hours",
    "s241_total_lbas_written",
    "s242_total_lbas_read",
]

#: The S.M.A.R.T. attributes among them.
ATTRIBUTES = READING_COLUMNS[5:]

READINGS_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in READING_COLUMNS])

# Positions of the fields the queries use inside a raw reading message.
RAW_FIELD_POSITIONS = {
    "date": 0,
    "serial_number": 1,
    "model": 2,
    "failure": 3,
    "vault_id": 4,
    "s9_power_on_hours": 12,
    "s194_temperature_celsius": 25,
}
RAW_MIN_FIELDS = 26

# The six text fields the validation steps look at.
CHECKED_FIELDS = [
    "date",
    "serial_number",
    "model",
    "failure",
    "vault_id",
    "s194_temperature_celsius",
]

CLEAN_EVENT_SCHEMA = StructType(
    [
        StructField("event_time", TimestampType()),
        StructField("serial_number", StringType()),
        StructField("model", StringType()),
        StructField("failure", BooleanType()),
        StructField("vault_id", IntegerType()),
        StructField("s194_temperature_celsius", IntegerType()),
    ]
)
CLEAN_EVENT_COLUMNS = [f.name for f in CLEAN_EVENT_SCHEMA.fields]

DISK_TYPE = StructType(
    [StructField("model", StringType()), StructField("serial_number", StringType())]
)
DISKS_TYPE = ArrayType(DISK_TYPE)
RANKING_ENTRY_TYPE = StructType(
    [
        StructField("vault_id", IntegerType()),
        StructField("failures", LongType()),
        StructField("disks", DISKS_TYPE),
    ]
)
RANKING_TYPE = ArrayType(RANKING_ENTRY_TYPE)
RANKING_OUTPUT_SCHEMA = StructType(
    [
        StructField("output", StringType()),
        StructField("ts", LongType()),
        StructField("ranking", RANKING_TYPE),
    ]
)

TEMPERATURE_RESULT_COLUMNS = ["ts", "vault_id", "count", "mean_s194", "stddev_s194"]
TEMPERATURE_OUTPUT_SCHEMA = StructType(
    [
        StructField("output", StringType()),
        StructField("ts", LongType()),
        StructField("vault_id", IntegerType()),
        StructField("count", LongType()),
        StructField("mean_s194", DoubleType()),
        StructField("stddev_s194", DoubleType()),
    ]
)

# Number of ranking slots in a result and in the wide report layout.
RANKING_SLOTS = 10
WIDE_RANKING_COLUMNS = ["ts"] + [
    name for i in range(1, RANKING_SLOTS + 1) for name in (f"vault_id{i}", f"failures{i}")
]

# Output names of the two queries at their three window sizes.
DAY_MS = 86_400_000
TEMPERATURE_OUTPUTS = [("query1_day", 1), ("query1_3days", 3), ("query1_alldays", 23)]
RANKING_OUTPUTS = [("query2_day", 1), ("query2_3days", 3), ("query2_alldays", 23)]
