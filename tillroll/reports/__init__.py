"""Business reports: top brands, brand trends, and accepted versus rejected receipts."""
