"""Models trained on the Silver snapshot, each with its own evaluation metric."""
