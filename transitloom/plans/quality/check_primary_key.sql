FROM key_violations
