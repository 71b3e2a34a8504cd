"""DataFrame-to-DataFrame operators: bar merging, indicators, crosses, event studies and reports."""
