"""Brute-force Python reference implementations of the library's Spark computations."""

import json
import re
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq

from flowsieve.functions.wire import INTEGER_KEYS, WIRE_KEYS
from flowsieve.schemas import INPUT_FIELDS
from flowsieve.sources.dataset import table_path


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def _reject_json_constant(constant: str):
    raise ValueError(constant)


class _JsonFloat(float):
    """A JSON number with a fraction or exponent that preserves its source text."""

    def __init__(self, text: str):
        self.text = text


def _to_json_text(value) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value.text
        if isinstance(value, _JsonFloat)
        else json.dumps(value, ensure_ascii=False)
    )


def _parse_timestamp(text) -> datetime | None:
    if not isinstance(text, str) or not re.fullmatch(r"[0-9]{4}[-0-9]+T[0-9:.]+", text):
        return None
    try:
        return datetime.strptime(
            text, "%Y-%m-%dT%H:%M:%S" + ".%f" * ("." in text)
        ).replace(tzinfo=UTC)
    except ValueError:
        return None


def parse_payload(payload: bytes) -> dict | str:
    """Parse a payload into a flow record, or return the rejection reason."""
    try:
        record = json.loads(
            payload.decode(),
            parse_constant=_reject_json_constant,
            parse_float=_JsonFloat,
        )
    except UnicodeDecodeError:
        return "bad_utf8"
    except ValueError:
        return "bad_json"
    if not isinstance(record, dict):
        return "bad_json"
    integers = [record[key] for key in INTEGER_KEYS if record.get(key) is not None]
    if not all(type(value) is int and -(2**63) <= value < 2**63 for value in integers):
        return "bad_json"
    if set(record) != set(WIRE_KEYS.values()):
        return "bad_keys"
    if record["subscriberId"] is None:
        return "null_required"
    flow = {}
    for name, key in WIRE_KEYS.items():
        has_target_type = (
            key in INTEGER_KEYS or record[key] is None or isinstance(record[key], str)
        )
        flow[name] = record[key] if has_target_type else _to_json_text(record[key])
    timestamps = {
        name: _parse_timestamp(flow[name]) for name in ("start_time", "end_time")
    }
    return "bad_time" if None in timestamps.values() else flow | timestamps


def get_complete_inputs(feature_rows: list[dict]) -> tuple[list[dict], np.ndarray]:
    """Return the rows whose inputs are all non-null and finite, along with their input matrix."""
    matrix = np.array(
        [[row[name] for name in INPUT_FIELDS] for row in feature_rows], float
    )
    complete_mask = np.isfinite(matrix).all(axis=1)
    return [
        row
        for row, is_complete in zip(feature_rows, complete_mask, strict=True)
        if is_complete
    ], matrix[complete_mask]


def load_tensors(
    tensor_rows: list[dict], model_name: str | None = None
) -> dict[str, np.ndarray]:
    model_rows = [row for row in tensor_rows if row.get("model_name") == model_name]
    return {
        row["tensor_name"]: np.reshape(row["weights"], row["dims"])
        for row in model_rows
    }


def compute_losses(
    tensors: dict, inputs: np.ndarray, noise=0.0, batch_statistics: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-row MSE and KL divergence in a forward pass. Accepts complex weights for complex-step gradients."""

    def linear(layer, value):
        return value @ tensors[f"{layer}.weight"].T + tensors[f"{layer}.bias"]

    def batch_norm(layer, value):
        mean = (
            value.mean(axis=0) if batch_statistics else tensors[f"{layer}.running_mean"]
        )
        variance = (
            ((value - mean) ** 2).mean(axis=0)
            if batch_statistics
            else tensors[f"{layer}.running_var"]
        )
        return (value - mean) / np.sqrt(variance + 1e-5) * tensors[
            f"{layer}.weight"
        ] + tensors[f"{layer}.bias"]

    def relu(value):
        return np.where(value.real > 0, value, 0)

    hidden = relu(linear("enc2", batch_norm("enc_norm", linear("enc1", inputs))))
    mu = linear("mu", hidden)
    log_var = linear("log_var", hidden)
    log_var = np.where(abs(log_var.real) < 20, log_var, 20 * np.sign(log_var.real))
    decoded = relu(
        linear(
            "dec2",
            batch_norm("dec_norm", linear("dec1", mu + np.exp(log_var / 2) * noise)),
        )
    )
    return ((inputs - decoded) ** 2).mean(axis=1), (
        -0.5 * (1 + log_var - mu**2 - np.exp(log_var))
    ).sum(axis=1)


def compute_scores(tensors: dict, inputs: np.ndarray) -> np.ndarray:
    return np.add(*compute_losses(tensors, inputs))


def compute_numerical_gradient(
    objective, tensors: dict, names
) -> dict[str, np.ndarray]:
    """Compute the gradient of ``objective(tensors)`` with respect to the named tensors by complex-step differentiation."""
    gradients = {name: np.zeros(tensors[name].shape) for name in names}
    for name in names:
        for index in np.ndindex(tensors[name].shape):
            perturbed = tensors[name].astype(complex)
            perturbed[index] += 1e-30j
            gradients[name][index] = (
                np.imag(objective(tensors | {name: perturbed})) * 1e30
            )
    return gradients
