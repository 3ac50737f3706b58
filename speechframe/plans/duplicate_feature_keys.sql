-- Repeated (filename, timestamp) pairs and their distinct rows.
WITH p AS (
  SELECT filename, emotion, timestamp, [feature0, feature1, feature2, feature3, feature4, feature5, feature6, feature7, feature8, feature9, feature10, feature11, feature12, feature13, feature14, feature15, feature16, feature17, feature18, feature19, feature20, feature21, feature22, feature23, feature24, feature25, feature26, feature27, feature28, feature29, feature30, feature31, feature32, feature33, feature34, feature35, feature36, feature37, feature38, feature39, feature40, feature41, feature42, feature43, feature44, feature45, feature46, feature47, feature48, feature49, feature50, feature51, feature52, feature53, feature54, feature55, feature56, feature57, feature58, feature59, feature60, feature61, feature62, feature63, feature64, feature65, feature66, feature67, feature68, feature69, feature70, feature71, feature72, feature73, feature74, feature75, feature76, feature77, feature78, feature79, feature80, feature81, feature82, feature83, feature84, feature85, feature86, feature87, feature88, feature89, feature90, feature91, feature92, feature93, feature94, feature95, feature96, feature97, feature98, feature99, feature100, feature101, feature102, feature103, feature104, feature105, feature106, feature107, feature108, feature109, feature110, feature111, feature112, feature113, feature114, feature115, feature116, feature117, feature118, feature119, feature120, feature121, feature122, feature123, feature124, feature125, feature126, feature127, feature128, feature129, feature130, feature131, feature132, feature133, feature134, feature135, feature136, feature137, feature138, feature139, feature140, feature141, feature142, feature143, feature144, feature145, feature146, feature147, feature148, feature149, feature150, feature151, feature152, feature153, feature154, feature155, feature156, feature157, feature158, feature159, feature160, feature161, feature162, feature163, feature164, feature165, feature166, feature167, feature168, feature169, feature170, feature171, feature172, feature173, feature174, feature175, feature176, feature177, feature178, feature179] AS features
  FROM clip_features
)
SELECT filename, timestamp, count(*) AS n_rows, count(DISTINCT (emotion, features)) AS n_distinct
FROM p GROUP BY filename, timestamp HAVING count(*) >= 2
