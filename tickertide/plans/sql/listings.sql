SELECT DISTINCT symbol, name, exchange FROM assets
