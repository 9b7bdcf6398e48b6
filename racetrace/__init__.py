"""Build complete timelines, charts and reports from sparse motor-racing timing feeds with Spark."""

__version__ = "0.1.0"
