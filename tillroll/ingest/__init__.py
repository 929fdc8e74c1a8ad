"""Parse raw export lines into typed rows and audit the exports before loading."""
