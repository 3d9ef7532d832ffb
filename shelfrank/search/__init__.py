"""Top-k search using joins on posting lists pruned by score bounds, and tiles of bounded size.

A vector is a set of *cells*, each the weight of one *feature*: a user's centered ratings by book, a book's
centered ratings by user, or a book's TF-IDF weights by term. A *query* is a vector whose best-matching
*targets* are searched for. A feature's *posting list* holds the target cells for that feature. A *tile*
is the input to one task: a block of queries and the target cells they need, serialized into batches
called *parcels*. A *shard* is a tile-sized partition of complete target vectors.

A plain join and a window could express the same search, but would shuffle and sort one row for every pair
of overlapping vectors, only to keep k per query. Instead, joins compute only the products that a bound
cannot prune, and when many remain, NumPy accumulates them within a tile.
"""
