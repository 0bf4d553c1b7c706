"""The daily pipeline from fetched pages through Bronze, Silver and the warehouse to Gold."""
