"""Command-line jobs that read input locations and write output locations."""
