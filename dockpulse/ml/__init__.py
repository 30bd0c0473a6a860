"""Utilisation models: the global random forest, per-city regressions and station clustering."""
