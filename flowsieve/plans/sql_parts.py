"""Shared SQL fragments for the DuckDB reference queries. The connection time zone must be UTC.

They implement parsing, feature aggregation and scoring as simply as possible and share no logic with the Spark code.
"""

from flowsieve.functions.wire import INTEGER_KEYS, WIRE_KEYS
from flowsieve.model.autoencoder import Sizes
from flowsieve.schemas import FEATURE_FIELDS, FLOW_FIELDS, INPUT_FIELDS

FLOW_COLUMNS = ", ".join(FLOW_FIELDS)
FEATURE_COLUMNS = ", ".join(FEATURE_FIELDS)
INPUT_COLUMNS = ", ".join(INPUT_FIELDS)

DURATION = "(epoch_us(end_time) - epoch_us(start_time)) / 1e6"
IS_COMPLETE = " AND ".join(
    f"coalesce(isfinite({name}::DOUBLE), false)" for name in INPUT_FIELDS
)
IPV4_PATTERN = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
REJECT_STAGE = "CASE WHEN reject_reason IN ('null_required', 'bad_time') THEN 'row' ELSE 'json' END"

METRIC_AGGREGATES = ", ".join(
    f"{aggregate}({expr}) AS {aggregate}_{name}"
    for name, expr in (
        ("tx_bytes", "tx_bytes"),
        ("rx_bytes", "rx_bytes"),
        ("duration", DURATION),
    )
    for aggregate in ("min", "max", "avg")
)
FEATURE_AGGREGATES = f"""count(DISTINCT [src_ip]) AS unique_ips, count(DISTINCT [src_port]) AS unique_ports,
    count(*) AS num_records, {METRIC_AGGREGATES}"""

COMPLETE_HISTORY = f"(SELECT *, window_start::DATE AS window_date FROM feature_history WHERE {IS_COMPLETE})"
CURRENT_HISTORY = """(
    SELECT * FROM feature_history
    QUALIFY row_number() OVER (PARTITION BY window_start, subscriber_id, dst_ip
                               ORDER BY processing_time DESC, feature_id DESC) = 1)"""
BASELINE_DATES = f"(SELECT DISTINCT window_date FROM {COMPLETE_HISTORY} ORDER BY window_date LIMIT 7)"


def time_bucket(time: str, seconds: int) -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {time})"


def features(flows: str, time: str, seconds: int) -> str:
    """Build a subquery that computes the twelve features per window and subscriber-destination pair."""
    return f"""(
        SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end, subscriber_id, dst_ip,
               {FEATURE_AGGREGATES}
        FROM (SELECT *, {time_bucket(time, seconds)} AS window_start FROM {flows} WHERE {time} IS NOT NULL)
        GROUP BY window_start, subscriber_id, dst_ip)"""


def parse_wire_time(text_expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text_expr}, '\d{{4}}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?(\.\d{{1,6}})?')
        THEN try_strptime({text_expr}, ['%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M:%S.%f'])::TIMESTAMPTZ END"""


WIRE_KEY_LIST = str(sorted(WIRE_KEYS.values()))


def parse_payloads(
    table: str, text_expr: str, keys: str = "keys", time: str = "{}"
) -> str:
    """Build a subquery that adds the payload's ``keys``, the parsed flow columns and ``reject_reason`` to ``table``.

    ``keys`` is a SQL expression for the keys to validate. ``time`` is a template applied to the start and end time
    strings before parsing.
    """
    json_columns = ", ".join(
        f"arg_max(value, id) FILTER (key = '{key}') AS {key}_json"
        for key in WIRE_KEYS.values()
    )
    has_invalid_integer = " OR ".join(
        f"""({key}_json::VARCHAR <> 'null' AND (NOT regexp_full_match({key}_json::VARCHAR, '-?[0-9]+')
             OR try_cast({key}_json::VARCHAR AS BIGINT) IS NULL))"""
        for key in INTEGER_KEYS
    )

    def parse_field(key: str) -> str:
        as_text = f"({key}_json ->> '$')"
        if key.endswith("Time"):
            return parse_wire_time(time.replace("{}", as_text))
        return f"try_cast({as_text} AS BIGINT)" if key in INTEGER_KEYS else as_text

    return f"""(
        WITH records AS MATERIALIZED (
            SELECT *, row_number() OVER () AS record_no, {text_expr} AS body,
                   CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS object
            FROM {table}),
        objects AS (
            SELECT record_no, list(DISTINCT key) AS keys, {json_columns} FROM records, json_each(object) GROUP BY record_no)
        SELECT *, {", ".join(f"{parse_field(key)} AS {name}" for name, key in WIRE_KEYS.items())},
               CASE WHEN body IS NULL THEN 'bad_utf8'
                    WHEN object IS NULL OR {has_invalid_integer} THEN 'bad_json'
                    WHEN list_sort({keys}) IS DISTINCT FROM {WIRE_KEY_LIST} THEN 'bad_keys'
                    WHEN subscriber_id IS NULL THEN 'null_required'
                    WHEN start_time IS NULL OR end_time IS NULL THEN 'bad_time' END AS reject_reason
        FROM records LEFT JOIN objects USING (record_no))"""


PAYLOAD_TEXT = "try(decode(payload))"
PARSED_LINES = parse_payloads("flow_lines", "line_text")
PARSED_MESSAGES = parse_payloads("flow_messages", PAYLOAD_TEXT)
PARSED_ARCHIVE = parse_payloads(
    "flow_messages", PAYLOAD_TEXT, "list_filter(keys, lambda key: key <> 'publishTime')"
)
LINE_FLOWS = f"(SELECT * FROM {PARSED_LINES} WHERE reject_reason IS NULL)"
MESSAGE_FLOWS = f"(SELECT * FROM {PARSED_MESSAGES} WHERE reject_reason IS NULL)"
ARCHIVED_FLOWS = f"(SELECT * FROM {PARSED_ARCHIVE} WHERE reject_reason IS NULL)"

_TENSOR_COLUMNS = ", ".join(
    f"""any_value(weights) FILTER (tensor_name = '{name}') AS "t.{name}" """
    for name in (*Sizes().parameter_shapes, *Sizes().statistic_shapes, "threshold")
)
MODELS = (
    f"(SELECT model_name, {_TENSOR_COLUMNS} FROM model_weights GROUP BY model_name)"
)


def _linear(layer: str, vector: str) -> str:
    weight_row = f'"t.{layer}.weight"[(i - 1) * len({vector}) + 1 : i * len({vector})]'
    return f'list_transform("t.{layer}.bias", lambda bias, i: bias + list_inner_product({weight_row}, {vector}))'


def _relu(vector: str) -> str:
    return f"list_transform({vector}, lambda v: greatest(v, 0))"


def _batch_norm(layer: str, vector: str, batch: str | None) -> list[str]:
    moments = []
    for name, aggregate in (("mean", "avg"), ("var", "var_pop")):
        batch_stats = [
            f"{aggregate}({vector}[{i + 1}]) OVER (PARTITION BY {batch})"
            for i in range(Sizes().hidden)
        ]
        moment_expr = (
            f"[{', '.join(batch_stats)}]" if batch else f'"t.{layer}.running_{name}"'
        )
        moments.append(f"{moment_expr} AS {layer}_{name}")
    normalized = f'(v - {layer}_mean[i]) / sqrt({layer}_var[i] + 1e-5) * "t.{layer}.weight"[i] + "t.{layer}.bias"[i]'
    return [
        ", ".join(moments),
        f"list_transform({vector}, lambda v, i: {normalized}) AS {layer}",
    ]


def scored(
    feature_rows: str,
    model_filter: str = "model_name = 'serving'",
    batch: str | None = None,
) -> str:
    """Build a subquery that runs a forward pass on each complete row, once per model matching ``model_filter``.

    It adds ``model_name``, ``inputs``, ``mu``, ``log_var``, ``reconstruction``, ``mse``, ``kl``, ``score`` and
    ``flagged``. If ``batch`` is set, batch normalization uses statistics computed per value of that column.
    """
    steps = [
        f"{_linear('enc1', 'inputs')} AS enc1",
        *_batch_norm("enc_norm", "enc1", batch),
        f"{_relu(_linear('enc2', 'enc_norm'))} AS hidden",
        f"{_linear('mu', 'hidden')} AS latent, least(greatest({_linear('log_var', 'hidden')}[1], -20), 20) AS log_var",
        f"latent[1] AS mu, {_linear('dec1', 'latent')} AS dec1",
        *_batch_norm("dec_norm", "dec1", batch),
        f"{_relu(_linear('dec2', 'dec_norm'))} AS reconstruction",
        """list_avg(list_transform(inputs, lambda v, i: (v - reconstruction[i]) ** 2)) AS mse,
           -0.5 * (1 + log_var - mu * mu - exp(log_var)) AS kl""",
        'mse + kl AS score, mse + kl > "t.threshold"[1] AS flagged',
    ]
    query = f"""(SELECT *, [{INPUT_COLUMNS}]::DOUBLE[] AS inputs
                 FROM (SELECT * FROM {feature_rows} WHERE {IS_COMPLETE}) JOIN {MODELS} ON {model_filter})"""
    for step in steps:
        query = f"(SELECT *, {step} FROM {query})"
    return query


SCORED_HISTORY = scored(COMPLETE_HISTORY)
SCORED_BY_EACH_MODEL = scored(COMPLETE_HISTORY, "true")


def alerts(feature_rows: str) -> str:
    """Build a query that produces the anomalies table for ``feature_rows``, excluding ``processing_time``."""
    return f"""
        SELECT window_start, window_end, subscriber_id, dst_ip, unique_ips, unique_ports, num_records AS records,
               {INPUT_COLUMNS}, score
        FROM {scored(feature_rows)} WHERE flagged AND dst_ip IS NOT NULL"""


def located(flows: str) -> str:
    """Build a subquery that enriches flows with the geolocation of the narrowest block containing the source IP."""
    return f"""(
        WITH flows AS MATERIALIZED (SELECT * FROM {flows}),
        addresses AS (
            SELECT DISTINCT src_ip,
                   list_reduce(try_cast(string_split(src_ip, '.') AS BIGINT[]), lambda a, b: a * 256 + b) AS ip
            FROM flows WHERE regexp_full_match(src_ip, '{IPV4_PATTERN}')),
        places AS (
            SELECT src_ip, block_id, geo_country, geo_city, latitude, longitude
            FROM addresses JOIN geo_blocks ON ip BETWEEN first_ip AND last_ip
            QUALIFY row_number() OVER (PARTITION BY src_ip ORDER BY last_ip - first_ip, block_id) = 1)
        SELECT * FROM flows LEFT JOIN places USING (src_ip))"""
