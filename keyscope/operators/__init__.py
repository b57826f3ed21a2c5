"""DataFrame-to-DataFrame operators.

registry  ingestion registry -> worklist, quarantine, catalog mismatches
profile   key columns of worklist tables, exact distinct counts, conforming batches
link      latest profile row per key, linking columns to the primary key they name
score     fan-in, ratio, size class, name score, combined score, classes
fill      optional pointer fills and pointer repairs of the lookup table
audit     candidates, unregistered lookups, alert message, registration checks
graph     table reference graph: chain depth, clusters, reachability
quality   checks over exported tables: counts, top-k, skew, containment, keys
approx    sketched distinct counts and heavy hitters, sampled containment
history   drift, version history and coverage of the stored profile
learn     MLlib classifiers for lookup tables and primary-key columns
"""
