"""quayside: Spark jobs for container-shipping data.

The package turns tracking events, booking extracts, landed Kafka topics, pricing rules,
notification requests and bill-of-lading uploads into the tables a shipping data team
serves: validated position history, snapshots, saga states, quotes, routed messages and
searchable documents.  Every job is a DataFrame plan; Python runs on executors only for
ordered per-key folds that no built-in expression can state.

Layout:
    sources    reading the landed tables and streams, writing partitioned and keyed sinks
    functions  column expressions (geo distance, JSON containment, tokenising)
    operators  general DataFrame operators (ranking, islands, running totals, as-of joins,
               keyed folds, table changes)
    plans      the shipping jobs, one function per result, each taking (spark, data_dir)
    streaming  Structured Streaming forms of the event-driven jobs
"""

__all__ = ["session"]
