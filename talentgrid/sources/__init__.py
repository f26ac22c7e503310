"""Table readers, upload checks and exports."""
