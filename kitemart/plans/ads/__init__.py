"""Ad-log analytics over both platforms: reach, frequency, timing, sharing, attribution."""
