"""DataFrame-to-DataFrame operators: deduplication, group statistics, imputation,
encoding, evaluation and tuning."""
