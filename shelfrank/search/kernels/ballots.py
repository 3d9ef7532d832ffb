"""Build a vote-scoring tile from a query block and its matching posting lists in packed shards."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.search.kernels.packing import pack, spans
from shelfrank.search.kernels.tile import tile_function
from shelfrank.search.kernels.votes import VoteRule, vote_matches


def pack_queries(rows: pa.Table) -> pa.Array:
    """Pack query rows of the form ``(id, base)``, ``(id, feature, weight)`` or ``(id, barred_id)``."""
    column_sets = ["id", "base"], ["id", "feature", "weight"], ["id", "barred_id"]
    tables = (
        rows.select(names).filter(pc.is_valid(rows[names[1]])) for names in column_sets
    )
    return pack(*(column for table in tables for column in table.columns))


def pack_postings(entries: pa.Table) -> pa.Array:
    """Pack one posting list per feature. Null-feature entries only declare a target and get their own list."""
    features = entries["feature"].combine_chunks().dictionary_encode("encode")
    ids = entries["id"].combine_chunks().dictionary_encode()
    feature_codes = features.indices.to_numpy()
    id_codes = ids.indices.to_numpy()
    order = np.argsort(feature_codes)
    bases = np.zeros(len(ids.dictionary))
    bases[id_codes] = entries["base"].to_numpy()
    postings = (
        np.bincount(feature_codes),
        id_codes[order],
        entries["weight"].to_numpy()[order],
    )
    return pack(features.dictionary, ids.dictionary, bases, *postings)


def gathered_votes(
    block: list[pa.Array], parcels: Iterator[list[pa.Array]], rule: VoteRule
) -> Iterator[pa.RecordBatch]:
    (
        query_ids,
        bases,
        entry_query_ids,
        features,
        weights,
        exclusion_query_ids,
        excluded_ids,
    ) = block
    query_features = pc.unique(features)
    entries = pa.StructArray.from_arrays([features, weights], ["feature", "weight"])

    def to_singleton_lists(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(np.arange(len(values) + 1), values)

    tables = [
        pa.table({"id": query_ids, "base": bases}),
        pa.table({"id": entry_query_ids, "entries": to_singleton_lists(entries)}),
        pa.table(
            {"id": exclusion_query_ids, "barred": to_singleton_lists(excluded_ids)}
        ),
    ]
    for shard_features, target_ids, target_bases, *postings in parcels:
        lengths, target_codes, target_weights = (array.to_numpy() for array in postings)
        selected = np.flatnonzero(
            pc.or_(pc.is_in(shard_features, query_features), pc.is_null(shard_features))
        )
        indices = spans((lengths.cumsum() - lengths)[selected], lengths[selected])
        target_entries = {
            "cell_id": target_ids.take(target_codes[indices]),
            "cell_feature": shard_features.take(selected.repeat(lengths[selected])),
            "cell_weight": target_weights[indices],
            "cell_base": target_bases.take(target_codes[indices]),
        }
        columns = [
            pa.ListArray.from_arrays([0, len(indices)], values)
            for values in target_entries.values()
        ]
        tables.append(pa.table(columns, list(target_entries)))
    batches = pa.concat_tables(tables, promote_options="default").to_batches()
    return tile_function(vote_matches, rule=rule)(iter(batches))
