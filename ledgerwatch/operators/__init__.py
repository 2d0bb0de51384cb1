"""DataFrame operators: interval sums, rule measures, rules, scoring, reports, graph."""
