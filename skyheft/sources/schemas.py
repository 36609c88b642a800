"""Input table schemas. Columns that no job needs are omitted and never read."""

from __future__ import annotations

from collections.abc import Mapping

from skyheft.functions.sql import quoted

TRAJECTORY_POINTS = {
    "point_seq": "bigint",
    "source_date": "date",
    "flight_id": "bigint",
    "point_time": "timestamp",
    "latitude": "double",
    "longitude": "double",
    "altitude": "double",
    "groundspeed": "double",
    "vertical_rate": "double",
    "track": "double",
    "u_component_of_wind": "double",
    "v_component_of_wind": "double",
    "specific_humidity": "double",
}

FLIGHTS = {
    "flight_id": "bigint",
    "flight_date": "date",
    "callsign": "string",
    "adep": "string",
    "name_adep": "string",
    "country_code_adep": "string",
    "ades": "string",
    "name_ades": "string",
    "country_code_ades": "string",
    "actual_offblock_time": "timestamp",
    "arrival_time": "timestamp",
    "aircraft_type": "string",
    "wtc": "string",
    "airline": "string",
    "flight_duration": "double",
    "taxiout_time": "double",
    "flown_distance": "double",
    "tow": "double",
}

TABLES = {
    "trajectory_points": TRAJECTORY_POINTS,
    "flights": FLIGHTS,
    "flight_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "summary_csv_lines": {
        "flight_id": "bigint",
        "source_date": "date",
        "header_text": "string",
        "line_text": "string",
    },
    "airports": {
        "ident": "string",
        "gps_code": "string",
        "latitude_deg": "double",
        "longitude_deg": "double",
        "elevation_ft": "double",
    },
    "aircraft_specs": {
        "aircraft_type": "string",
        "oew": "double",
        "mtow": "double",
        "range_nm": "double",
    },
    "aircraft_clusters": {"aircraft_type": "string", "aircraft_type_cluster": "int"},
    "output_listing": {"file_path": "string"},
}

# Raw source names of the columns that the library renames to avoid SQL keywords.
SOURCE_COLUMN_NAMES = {
    "point_time": "timestamp",
    "flight_date": "date",
    "range_nm": "range",
    "aircraft_type_cluster": "cluster",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
