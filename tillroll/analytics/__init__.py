"""Analytics beyond the standard report: user activity, market baskets, brand graphs and sketches."""
