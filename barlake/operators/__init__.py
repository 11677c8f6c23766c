"""DataFrame-to-DataFrame operators over bars, layers and reports."""
