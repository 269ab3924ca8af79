import base64
import datetime as dt
import os

import pyarrow as pa

from littoral.functions.png import decode_rgba
from littoral.operators.scenes import Selection


def test_finished_requests_leave_before_scenes_are_matched(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    span = dt.date(2019, 1, 1), dt.date(2019, 1, 6)
    site = Selection(spark, root, *span).requests.orderBy("site_code").first()
    path = f"processed/{site.countryCode}-{site.locationName}-2019-01-01.png"
    done = spark.createDataFrame([(path,), (path,), (None,)], "path string")
    left = {(r.site_code, str(r.date)) for r in Selection(spark, root, *span, processed=done).requests.collect()}
    assert (site.site_code, "2019-01-01") not in left and (site.site_code, "2019-01-06") in left
