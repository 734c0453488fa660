{{plans/two_decimals avg(if($1, 100, 0))}}
