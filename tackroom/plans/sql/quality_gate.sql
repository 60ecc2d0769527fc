SELECT passed, total, failed, error_failures FROM gate
