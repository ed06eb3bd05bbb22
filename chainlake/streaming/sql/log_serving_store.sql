{transfer_logs_in_ranges}
