"""DataFrame-to-DataFrame operators for sensor series: quality checks, rolling windows,
robust statistics, context, episodes, grids, features, isolation forest, LOF, ensemble and
evaluation."""
