"""DataFrame-to-DataFrame steps of the metering pipeline."""
