"""DataFrame-to-DataFrame building blocks of every report and model step."""
