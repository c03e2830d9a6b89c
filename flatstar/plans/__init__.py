"""Query plans: the thirteen flight queries, runnable jobs and the benchmark suite."""
