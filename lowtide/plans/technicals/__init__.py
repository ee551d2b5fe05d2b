"""Technical analysis reports: indicators, episodes, signals and breadth."""
