"""Table schemas, readers and writers."""

from wayfarer.sources.tables import (
    ACCIDENTS_RAW_SCHEMA,
    CITY_SCHEMA,
    DRIVER_SCHEMA,
    GEOCODES_SCHEMA,
    POINTS_SCHEMA,
    REGIONS_SCHEMA,
    STATE_CODES_SCHEMA,
    TRIPS_SCHEMA,
    load_table,
    read_csv,
    read_csv_text,
    read_geojson,
    read_regions,
    table_path,
)
from wayfarer.sources.sinks import CSV_OPTIONS, save_table, store, write_csv, write_geojson, write_table
