"""Source IP geolocation queries over the flow archive."""

from pyspark.sql import DataFrame, SparkSession

from flowsieve.operators import geo
from flowsieve.plans import sql_parts as sql
from flowsieve.schemas import FLOW_FIELDS
from flowsieve.sources.dataset import read_table


def geo_enrich_flows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich each archived flow with the country, city and coordinates of its source IP."""
    return geo.geolocate_flows(
        read_table(spark, sf_dir, "flow_log").select(*FLOW_FIELDS),
        read_table(spark, sf_dir, "geo_blocks"),
    )


LOCATED_FLOWS_SQL = f"SELECT {sql.FLOW_COLUMNS}, {', '.join(geo.GEO_COLUMNS)} FROM {sql.located('flow_log')}"


def geo_unexpected_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subscribers sending traffic from countries other than their most frequent one."""
    return geo.find_unexpected_countries(geo_enrich_flows(spark, sf_dir))


UNEXPECTED_COUNTRIES_SQL = f"""
    SELECT subscriber_id, geo_country,
           first_value(geo_country) OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, geo_country)
               AS home_country,
           count(*) AS flows, count(*) / sum(count(*)) OVER (PARTITION BY subscriber_id) AS flow_share,
           min(end_time) AS first_seen, max(end_time) AS last_seen
    FROM ({LOCATED_FLOWS_SQL}) WHERE geo_country IS NOT NULL
    GROUP BY subscriber_id, geo_country QUALIFY geo_country <> home_country"""


def geo_impossible_travel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subscribers whose consecutive flows originate from locations too far apart for the elapsed time."""
    return geo.detect_impossible_travel(geo_enrich_flows(spark, sf_dir))


IMPOSSIBLE_TRAVEL_SQL = f"""
    WITH sightings AS (
        SELECT DISTINCT subscriber_id, start_time, block_id, radians(latitude) AS north, radians(longitude) AS east
        FROM ({LOCATED_FLOWS_SQL}) WHERE start_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)),
    moves AS (
        SELECT subscriber_id, start_time,
               (epoch_us(start_time) - epoch_us(lag(start_time) OVER trail)) / 3.6e9 AS hours,
               sin((north - lag(north) OVER trail) / 2) ** 2
               + cos(north) * cos(lag(north) OVER trail) * sin((east - lag(east) OVER trail) / 2) ** 2 AS haversine
        FROM sightings WINDOW trail AS (PARTITION BY subscriber_id ORDER BY start_time, block_id))
    SELECT subscriber_id, start_time::DATE AS flow_date, count(*) AS jumps, max(km) AS max_km,
           min(start_time) AS first_jump
    FROM (SELECT *, 2 * 6371 * asin(sqrt(least(abs(haversine), 1))) AS km FROM moves WHERE hours IS NOT NULL)
    WHERE km > 500 AND km > 1000 * hours GROUP BY ALL"""
