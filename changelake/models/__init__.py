"""Models trained on the changelog and on monitoring samples."""
