"""Star builders, reports and whole jobs for the music and shop domains."""
