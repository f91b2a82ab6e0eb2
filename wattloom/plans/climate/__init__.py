"""Room climate and thermometer health jobs, based on the stored temperature history."""
