"""Executor-side processing of packs: rows that each store many readings of one zone bucket as compressed columns.

Readings mostly arrive in time order, so in a large feed a task sees few readings per zone but many per bucket.
A bucket with a negative ID contains only some of the zones in its series; all others contain complete series.

A record's ``moment`` stores the hour number in the upper 32 bits and the tick's calendar index in the lower 32.
Null measures are encoded as NaN. Sums use the same order as the row-based plans, so rounding is identical.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Zone list rows, the zone row index of each deduplicated reading, and those readings sorted by zone and time.
Chunk = tuple[pa.RecordBatch, np.ndarray, dict[str, np.ndarray]]

PACK_SCHEMA = "bucket int, readings bigint, records binary"

_ZONE_KEYS = ("network_id", "zone_id")
_LOW_32_BITS_MASK = 2**32 - 1
_MICROS_PER_HOUR = 3_600_000_000
_READINGS_AT_ONCE = 100_000
_PACKED_AT_ONCE = 1_000_000


def packed(batches: Batches, record: np.dtype) -> Iterator[pa.RecordBatch]:
    """Pack unsorted readings into compressed ``records`` by bucket. A bucket may produce multiple packs."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _PACKED_AT_ONCE:
            yield _pack_batch(pa.concat_batches(buffered), record)
            buffered = []
    if buffered:
        yield _pack_batch(pa.concat_batches(buffered), record)


def zone_hours(
    batches: Batches, record: np.dtype, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Aggregate hourly load per zone from packs and zone list rows sorted by bucket and zone."""
    for zones, zone_idx, readings in _iter_chunks(batches, _ZONE_KEYS, record):
        hour = readings["moment"] >> 32
        utilization = _occupancy_ratio(
            readings["occupancy"], zones["capacity"], zone_idx, np.nan
        )
        group_starts, group_ids = _find_key_runs(
            _factorize_keys(zones, _ZONE_KEYS)[zone_idx], hour
        )
        count = np.bincount(group_ids)
        columns = {
            **{key: zones[key].take(zone_idx[group_starts]) for key in _ZONE_KEYS},
            "hour_start": hour[group_starts] * _MICROS_PER_HOUR,
            "readings": count,
            "utilization": _mean_or_null(*_group_sum_and_count(group_ids, utilization)),
            "peak_utilization": pa.array(
                np.fmax.reduceat(utilization, group_starts), from_pandas=True
            ),
            "total_volume": _group_sum_and_count(group_ids, readings["volume"])[0],
            "queue_length_proxy": np.bincount(group_ids, np.fmax(utilization - 1, 0))
            / count,
        }
        yield pa.record_batch(columns).select(schema.names).cast(schema)


def series_totals(
    batches: Batches,
    record: np.dtype,
    schema: pa.Schema,
    keys: Sequence[str],
    rolling: int,
    blend: tuple[float, float, float],
) -> Iterator[pa.RecordBatch]:
    """Compute the aggregates in ``schema`` from packs and zone list rows sorted by bucket, series and zone.

    Complete series yield one row per hour, using ``blend``: (quantile, mean weight, quantile weight).
    Partial series yield one row per ``moment``, with the ``utilizations`` of the zones in the bucket.
    """
    for zones, zone_idx, readings in _iter_chunks(batches, keys, record):
        series_ids = _factorize_keys(zones, keys)[zone_idx]
        moment = readings["moment"]
        utilization = _occupancy_ratio(
            readings["occupancy"], zones["capacity"], zone_idx, np.nan
        )
        order, tick_starts, tick_ids = _sort_within_groups(
            series_ids << 32 | moment & _LOW_32_BITS_MASK, utilization
        )
        utilization, first_rows = utilization[order], order[tick_starts]
        total, valid_count = _group_sum_and_count(tick_ids, utilization)
        if _get_bucket_id(zones) >= 0:
            group_starts, group_ids = _find_key_runs(
                series_ids[first_rows], moment[first_rows] >> 32
            )
            quantile, mean_weight, quantile_weight = blend
            blended = mean_weight * (
                total / valid_count.clip(1)
            ) + quantile_weight * _quantile(
                utilization, tick_starts, valid_count, quantile
            )
            ticks_used = np.bincount(group_ids, valid_count > 0)
            mean = _mean_or_null(
                np.bincount(group_ids, np.where(valid_count > 0, blended, 0)),
                ticks_used,
            )
            columns = {"ticks_used": ticks_used, "utilization": mean}
        else:
            group_starts = group_ids = np.arange(len(tick_starts))
            valid_utilizations = pa.ListArray.from_arrays(
                np.append(0, valid_count.cumsum()), utilization[~np.isnan(utilization)]
            )
            columns = {"moment": moment[first_rows], "utilizations": valid_utilizations}
        columns |= {
            key: zones[key].take(zone_idx[first_rows[group_starts]]) for key in keys
        }
        columns["hour_start"] = (
            moment[first_rows[group_starts]] >> 32
        ) * _MICROS_PER_HOUR
        if "volume" in readings:
            measures = {
                "volume": readings["volume"][order],
                "rolling_3h_volume": _rolling_mean(
                    readings["volume"], zone_idx, rolling
                )[order],
                "queue_length_proxy": np.fmax(utilization - 1, 0),
                "occupancy_density": _occupancy_ratio(
                    readings["occupancy"], zones["area"], zone_idx, 0
                )[order],
            }
            for name, values in measures.items():
                tick_totals = _group_sum_and_count(
                    tick_ids, values, skip_nan=name in ("volume", "rolling_3h_volume")
                )
                columns |= _sum_count_columns(
                    name, *(np.bincount(group_ids, part) for part in tick_totals)
                )
            columns |= _aggregate_zone_attributes(
                zones, zone_idx[order], tick_starts[group_starts]
            )
        null_columns = {
            field.name: pa.nulls(len(group_starts), field.type)
            for field in schema
            if field.name not in columns
        }
        yield pa.record_batch(columns | null_columns).select(schema.names).cast(schema)


def _pack_batch(batch: pa.RecordBatch, record: np.dtype) -> pa.RecordBatch:
    """Build one pack per bucket. Each ID, the ID null bitmask and each ``record`` field take eight bytes per reading."""
    ids = [batch[key].fill_null(0).to_numpy() for key in _ZONE_KEYS]
    null_mask = sum(
        batch[key].is_null().to_numpy(zero_copy_only=False) * 2**bit
        for bit, key in enumerate(_ZONE_KEYS)
    )
    fields = (
        batch[name].to_numpy(zero_copy_only=False).astype(record[name], copy=False)
        for name in record.names
    )
    bucket, order = _stable_sort_with_indices(batch["bucket"].to_numpy())
    columns = [
        column.take(order)
        for column in (*ids, null_mask, *(field.view(np.int64) for field in fields))
    ]
    offsets = np.append(_find_key_runs(bucket)[0], len(batch))
    codec = pa.Codec("zstd", 1)
    payloads = (
        np.concatenate([column[start:end] for column in columns])
        for start, end in pairwise(offsets)
    )
    records = [codec.compress(payload, asbytes=True) for payload in payloads]
    return pa.record_batch(
        {
            "bucket": bucket[offsets[:-1]].astype("i4"),
            "readings": np.diff(offsets),
            "records": records,
        }
    )


def _unpack_columns(packs: pa.RecordBatch, record: np.dtype) -> list[np.ndarray]:
    num_columns = len(_ZONE_KEYS) + 1 + len(record)
    codec = pa.Codec("zstd")
    decoded_packs = (
        np.frombuffer(
            codec.decompress(records, 8 * num_columns * num_readings), np.int64
        ).reshape(num_columns, num_readings)
        for records, num_readings in zip(
            packs["records"].to_pylist(), packs["readings"].to_pylist()
        )
    )
    return [np.concatenate(column) for column in zip(*decoded_packs)]


def _get_bucket_id(rows: pa.RecordBatch) -> int:
    return rows["bucket"][0].as_py()


def _iter_buckets(batches: Batches) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield the zone list rows and the packs of each bucket, skipping buckets without readings."""
    slices = (
        batch[start:end]
        for batch in filter(len, batches)
        for start, end in pairwise(
            [*_find_key_runs(batch["bucket"].to_numpy())[0], len(batch)]
        )
    )
    for _, bucket_slices in groupby(slices, _get_bucket_id):
        rows = pa.concat_batches(list(bucket_slices))
        if rows["records"].null_count < len(rows):
            yield rows.filter(rows["records"].is_null()), rows.filter(
                rows["records"].is_valid()
            )


def _iter_chunks(
    batches: Batches, keys: Sequence[str], record: np.dtype
) -> Iterator[Chunk]:
    """Yield each bucket in bounded-size chunks without splitting a series, skipping chunks without readings."""
    for zones, packs in _iter_buckets(batches):
        network_id, zone_id, null_mask, *fields = _unpack_columns(packs, record)
        run_starts, run_ids = _find_key_runs(network_id, zone_id, null_mask)
        ids = {
            key: pa.concat_arrays(
                [
                    zones[key],
                    pa.array(
                        values[run_starts],
                        zones[key].type,
                        null_mask[run_starts] & 2**bit > 0,
                    ),
                ]
            )
            for bit, (key, values) in enumerate(zip(_ZONE_KEYS, (network_id, zone_id)))
        }
        zone_codes, codes = np.split(
            _factorize_keys(pa.record_batch(ids), _ZONE_KEYS), [len(zones)]
        )
        codes, order = _stable_sort_with_indices(codes[run_ids])

        series_starts, _ = _find_key_runs(_factorize_keys(zones, keys))
        reading_offsets = codes.searchsorted(zone_codes[series_starts])
        chunk_starts, _ = _find_key_runs(reading_offsets // _READINGS_AT_ONCE)
        for (zone_start, start), (zone_end, end) in pairwise(
            [
                *zip(series_starts[chunk_starts], reading_offsets[chunk_starts]),
                (len(zones), len(codes)),
            ]
        ):
            if start < end:
                records = {
                    name: values[order[start:end]].view(record[name])
                    for name, values in zip(record.names, fields)
                }
                base_code = zone_codes[zone_start]
                yield _deduplicate_readings(
                    zones[zone_start:zone_end],
                    zone_codes[zone_start:zone_end] - base_code,
                    codes[start:end] - base_code,
                    records,
                )


def _deduplicate_readings(
    zones: pa.RecordBatch,
    zone_codes: np.ndarray,
    record_codes: np.ndarray,
    records: dict[str, np.ndarray],
) -> Chunk:
    """Keep the latest delivery of each reading.

    ``zone_codes`` and ``record_codes`` are the factorized zone keys of ``zones`` and ``records``.
    """
    key = record_codes << 32 | records["moment"] & _LOW_32_BITS_MASK
    order = key.argsort(stable=True)
    key = key[order]
    is_last = np.append(key[1:] != key[:-1], True)
    duplicate_idx = np.flatnonzero(~(is_last & np.roll(is_last, 1)))
    precedence = (
        np.nan_to_num(records[name][order[duplicate_idx]], nan=-np.inf)
        for name in list(records)[:0:-1]
    )
    order[duplicate_idx] = order[duplicate_idx][
        np.lexsort([*precedence, key[duplicate_idx]])
    ]
    order, codes = order[is_last], key[is_last] >> 32

    zone_counts = np.bincount(zone_codes)
    zone_idx = (zone_counts.cumsum() - zone_counts)[codes]
    if zone_counts.max() > 1:
        # Match join semantics: duplicate zone list rows fan out that zone's readings.
        reading_idx = np.repeat(np.arange(len(order)), zone_counts[codes])
        order, zone_idx = order[reading_idx], zone_idx[reading_idx] + np.arange(
            len(reading_idx)
        ) - reading_idx.searchsorted(reading_idx)
    return zones, zone_idx, {name: values[order] for name, values in records.items()}


def _stable_sort_with_indices(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort integers of up to 32 bits in ascending order, returning the values and their original indices."""
    sorted_keys = np.sort(
        codes.astype(np.int64, copy=False) << 32 | np.arange(len(codes))
    )
    return sorted_keys >> 32, sorted_keys & _LOW_32_BITS_MASK


def _factorize_keys(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Encode each row's key, including nulls, as a zero-based integer in order of first appearance."""
    codes = np.zeros(len(rows), np.int64)
    for key in keys:
        column_codes = rows[key].dictionary_encode("encode").indices.to_numpy()
        codes = (
            pa.array(codes * len(rows) + column_codes)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return codes


def _find_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal keys and the run ID of each row."""
    is_first = np.append(
        True, np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    )
    return np.flatnonzero(is_first), is_first.cumsum() - 1


def _sort_within_groups(
    key: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order by key and then value (NaN last), plus :func:`_find_key_runs` of the sorted keys."""
    key_order = key.argsort(stable=True)
    run_starts, run_ids = _find_key_runs(key[key_order])
    value_order = np.fmin(values[key_order], np.inf).argsort()
    ranks = (
        np.sort(run_ids[value_order] << 32 | np.arange(len(key))) & _LOW_32_BITS_MASK
    )
    return key_order[value_order[ranks]], run_starts, run_ids


def _quantile(
    sorted_values: np.ndarray, first: np.ndarray, count: np.ndarray, quantile: float
) -> np.ndarray:
    last_idx = (count - 1).clip(0)
    lower_idx = (last_idx * quantile).astype(int)
    lower = sorted_values[first + lower_idx]
    upper = sorted_values[first + np.minimum(lower_idx + 1, last_idx)]
    return lower + (upper - lower) * (last_idx * quantile - lower_idx)


def _occupancy_ratio(
    occupancy: np.ndarray, divisors: pa.Array, zone_idx: np.ndarray, fill_value: float
) -> np.ndarray:
    divisor = divisors.fill_null(0).to_numpy().astype(float)[zone_idx]
    is_valid = ~np.isnan(occupancy) & (divisor != 0)
    return np.divide(
        occupancy,
        divisor,
        out=np.full(len(zone_idx), float(fill_value)),
        where=is_valid,
    )


def _rolling_mean(values: np.ndarray, zone_idx: np.ndarray, length: int) -> np.ndarray:
    """Compute a trailing mean per zone. Each window is summed from scratch, so a spike causes no lasting rounding error."""
    positions = np.empty_like(zone_idx)
    positions[zone_idx.argsort(stable=True)] = np.arange(len(zone_idx))
    # Pad with zeros between zones so that a window never overlaps the previous zone.
    positions += zone_idx * length
    size = positions.max() + 1
    is_valid = ~np.isnan(values)
    padded = np.zeros(size + length)
    valid_counts = np.zeros(size + length)
    total = np.zeros(size)
    padded[positions + length], valid_counts[positions + length] = (
        np.where(is_valid, values, 0),
        is_valid,
    )
    for shift in range(1, length + 1):
        total += padded[shift : shift + size]
    valid_counts = valid_counts.cumsum()
    count = (valid_counts[length:] - valid_counts[:size])[positions]
    return np.divide(
        total[positions], count, out=np.full(len(zone_idx), np.nan), where=count > 0
    )


def _group_sum_and_count(
    group_ids: np.ndarray, values: np.ndarray, skip_nan: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    count = np.bincount(group_ids)
    if not skip_nan:
        return np.bincount(group_ids, values), count
    is_null = np.isnan(values)
    return np.bincount(group_ids, np.where(is_null, 0, values)), count - np.bincount(
        group_ids[is_null], minlength=len(count)
    )


def _mean_or_null(total: np.ndarray, count: np.ndarray) -> pa.Array:
    return pa.array(total / count.clip(1), mask=count == 0)


def _sum_count_columns(name: str, total: np.ndarray, count: np.ndarray) -> dict:
    return {f"{name}_sum": pa.array(total, mask=count == 0), f"{name}_count": count}


def _aggregate_zone_attributes(
    zones: pa.RecordBatch, zone_idx: np.ndarray, first: np.ndarray
) -> dict:
    """For each run of readings, sum their zones' charger counts and take each flag from the lowest zone where it is non-null."""
    columns = {}
    for name in ("capacity", "fast_count"):
        parts = (
            part.cast(pa.int64()).to_numpy()
            for part in (zones[name].fill_null(0), zones[name].is_valid())
        )
        columns |= _sum_count_columns(
            name, *(np.add.reduceat(part[zone_idx], first) for part in parts)
        )
    for name in ("cbd", "dynamic_pricing"):
        non_null_idx = np.where(
            zones[name].is_valid().to_numpy(zero_copy_only=False),
            np.arange(len(zones)),
            len(zones),
        )
        min_idx = np.minimum.reduceat(non_null_idx[zone_idx], first)
        min_idx = pa.array(min_idx, mask=min_idx == len(zones))
        columns |= {
            f"{name}_zone": zones["zone_id"].take(min_idx),
            name: zones[name].take(min_idx),
        }
    return columns
