"""The four fraud detection rules, with supporting metrics and evidence for fraud analysts."""
